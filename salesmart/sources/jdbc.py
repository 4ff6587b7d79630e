"""Month-bounded reads from a source database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.erp_api import month_bounds


def month_predicates(months: list[dt.date], column: str) -> list[str]:
    """One WHERE clause per month, so each month is read by its own partition."""
    out = []
    for m in months:
        first, last = month_bounds(m)
        out.append(f"{column} >= '{first.isoformat()}' AND {column} <= '{last.isoformat()}'")
    return out


def read_jdbc_months(spark: SparkSession, url: str, query: str, months: list[dt.date], column: str,
                     properties: dict | None = None) -> DataFrame:
    """Rows of ``query`` for each month, read in parallel with one partition per month.

    The bounds are pushed to the database as predicates of a subquery, so each
    partition transfers only its month.
    """
    return spark.read.jdbc(url=url, table=f"({query}) kit_sales", predicates=month_predicates(months, column),
                           properties=properties or {})
