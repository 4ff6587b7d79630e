"""Aggregations and window measures shared by the marts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.rules import WEEK_WEIGHTS


def monthly_sum(df: DataFrame, period: str, keys: list[str], measure: str, out: str = "units") -> DataFrame:
    """Sum a measure per period and key; an all-NULL group sums to NULL.

    Grouping treats NULL keys as equal, and the partial (map-side) aggregate keeps
    hot keys from reaching one task as raw rows.
    """
    return df.groupBy(F.col(period).alias("month"), *keys).agg(F.sum(measure).alias(out))


def running_year_sum(value: str, month: str, keys: list[str], year: str | None = None) -> Column:
    """Year-to-date sum over ``keys`` within a calendar year, months sharing a value.

    The frame is a range up to the current month, so all rows of one month get the
    same total, including rows that differ only in columns outside ``keys``.
    ``year`` names a column holding the month's year; partitioning by that column
    (rather than by the expression) lets the window reuse an existing exchange.
    """
    w = (
        Window.partitionBy(F.col(year) if year else F.year(month), *keys)
        .orderBy(F.col(month))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(w)


def allocate_weeks(total, weights: tuple[Decimal, ...] = WEEK_WEIGHTS) -> list[Column]:
    """Split a total into rounded weighted weeks (half up); the last week takes the remainder."""
    total = F.col(total) if isinstance(total, str) else total
    parts = [F.round(total.cast("decimal(20,0)") * F.lit(w), 0).cast("bigint") for w in weights]
    rest = total
    for p in parts:
        rest = rest - p
    return [*parts, rest.cast("bigint")]


def sum_if(cond: Column, value) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; NULL when none qualify."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(cond, value))


def filter_any_measure(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where at least one measure is non-NULL; zero counts as present."""
    return df.dropna(how="all", subset=cols)
