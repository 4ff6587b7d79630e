"""Small named operators."""

import datetime as dt

from salesmart.operators import projections as P

D = dt.date


def test_month_window(spark):
    months = spark.createDataFrame([(D(2023, m, 1),) for m in range(1, 8)], "m date")
    assert [r.m for r in P.scan_month_window(months, "m", D(2023, 6, 15)).collect()] == [D(2023, m, 1) for m in range(1, 7)]


def test_remap_values(spark):
    df = spark.createDataFrame([("old",), ("other",), (None,)], "v string")
    assert [r[0] for r in df.select(P.remap_values("v", {"old": "new"})).collect()] == ["new", "other", None]
