"""Laws of the insert-only dimensions."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans import dimensions
from salesmart.schemas import STAGE_SCHEMA

NOW = dt.datetime(2025, 1, 1)
LATER = dt.datetime(2025, 2, 1)


def stage_rows(spark, rows):
    """rows: (load_date, counterparty_id, counterparty, division, country, country_code)."""
    full = []
    for ld, cid, cp, div, country, code in rows:
        r = {c: None for c in STAGE_SCHEMA.fieldNames()}
        r.update(extracted_at=dt.datetime(ld.year, ld.month, 5), load_date=ld, counterparty_id=cid, counterparty=cp,
                 division=div, country=country, country_code=code)
        full.append(tuple(r[c] for c in STAGE_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, STAGE_SCHEMA)


JAN, FEB = dt.date(2023, 1, 1), dt.date(2023, 2, 1)


def test_counterparty_naming_and_exclusions(spark):
    stage = stage_rows(spark, [
        (JAN, "007", "Old name", "D", "РОССИЯ", "643"),
        (FEB, "007", "New name", "D", "РОССИЯ", "643"),
        (FEB, "007", "Another", "D", "РОССИЯ", "643"),      # same month: the smallest name wins
        (JAN, "7", "Seven", "D", "РОССИЯ", "643"),           # leading zeros make another member
        (JAN, None, "No id", "D", None, None),
        (JAN, "  ", "Blank id", "", None, ""),
        (FEB, "008", None, " ", None, None),                 # no name at all
        (JAN, "009", "Named in January", "D", None, None),
        (FEB, "009", None, "D", None, None),                  # a later month without a name does not count
    ])
    dim = dimensions.load_dim_counterparty(stage, None, NOW)
    got = {r.source_id: r.name for r in dim.collect()}
    assert got == {"007": "Another", "7": "Seven", "008": None, "009": "Named in January"}
    ids = [r.id for r in dim.collect()]
    assert len(set(ids)) == 4 and min(ids) > 0


def test_reload_adds_nothing_and_later_loads_append(spark):
    stage = stage_rows(spark, [(JAN, "1", "A", "D1", "X", "1"), (JAN, "2", "B", "D2", "Y", None)])
    first = dimensions.load_dim_counterparty(stage, None, NOW).persist()
    again = dimensions.load_dim_counterparty(stage, first, LATER)
    assert again.count() == 0
    renamed = stage_rows(spark, [(FEB, "1", "A renamed", "D1", "X", "1"), (FEB, "3", "C", "D3", "Z", "9")])
    new = dimensions.load_dim_counterparty(renamed, first, LATER).collect()
    assert [(r.source_id, r.name) for r in new] == [("3", "C")]
    assert new[0].id > max(r.id for r in first.collect())


def test_division_members(spark):
    stage = stage_rows(spark, [(JAN, "1", "A", d, None, None) for d in ["Div", "div", " ", "", None, "Div"]])
    got = sorted(r.name for r in dimensions.load_dim_division(stage, None, NOW).collect())
    assert got == [" ", "Div", "div"]


def test_country_members(spark):
    stage = stage_rows(spark, [
        (JAN, "1", "A", None, "РОССИЯ", "643"), (JAN, "1", "A", None, "РОССИЯ", ""),
        (JAN, "1", "A", None, "РОССИЯ", None), (JAN, "1", "A", None, "РОССИЯ ", "643"),
        (JAN, "1", "A", None, None, None), (JAN, "1", "A", None, None, "643"),
    ])
    dim = dimensions.load_dim_country(stage, None, NOW).persist()
    got = sorted(((r.name or "~"), (r.code if r.code is not None else "~")) for r in dim.collect())
    assert got == [("~", "643"), ("РОССИЯ", ""), ("РОССИЯ", "643"), ("РОССИЯ", "~"), ("РОССИЯ ", "643")]
    assert dimensions.load_dim_country(stage, dim, LATER).count() == 0


def test_surrogate_keys_are_dense_and_stable(spark):
    from salesmart.operators.keys import assign_surrogate_keys
    members = spark.range(1000).select(F.format_string("%05d", "id").alias("k"))
    a = {r.k: r.id for r in assign_surrogate_keys(members, ["k"], start_after=41).collect()}
    b = {r.k: r.id for r in assign_surrogate_keys(members.repartition(7), ["k"], start_after=41).collect()}
    assert a == b and sorted(a.values()) == list(range(42, 1042))
