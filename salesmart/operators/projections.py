"""Row-level operators: value renames and month windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.periods import month_start


def remap_values(c, mapping: dict[str, str]) -> Column:
    """Rewrite listed values; others pass through unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), c)


def scan_month_window(df: DataFrame, col: str, as_of, back: int = 5) -> DataFrame:
    """The run month and the ``back`` months before it, both ends inclusive, on a month column."""
    hi = month_start(F.lit(as_of).cast("date"))
    return df.where(F.col(col).between(F.add_months(hi, -back), hi))
