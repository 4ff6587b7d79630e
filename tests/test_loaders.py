"""Restartable loaders over stored tables."""

import datetime as dt
import os
import uuid

from salesmart.plans import pipeline
from salesmart.plans.history import catch_up_fact
from salesmart.plans.stage import stage_as_of
from salesmart.sources.tables import EXTRACTS, read_table
from tests.compare import normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_stage_loader_resumes(spark, data_root, tmp_path):
    extracts = read_table(spark, os.path.join(data_root, "sf0.001"), EXTRACTS)
    t1, t2 = dt.datetime(2023, 3, 1), dt.datetime(2024, 2, 1)
    pipeline.load_stage_up_to(extracts, str(tmp_path / "stage"), t1)
    store = pipeline.load_stage_up_to(extracts, str(tmp_path / "stage"), t2)
    again = pipeline.load_stage_up_to(extracts, str(tmp_path / "stage"), t2)
    want = rows(stage_as_of(extracts, t2))
    assert rows(store.stage(spark)) == want and rows(again.stage(spark)) == want


def test_catch_up_resumes_and_matches_the_set_based_replay(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    tables = {"extracts": read_table(spark, folder, EXTRACTS)}
    ns = "wh_" + uuid.uuid4().hex[:8]
    root = str(tmp_path / "wh")
    start, mid, end = dt.date(2023, 5, 28), dt.date(2023, 6, 2), dt.date(2023, 6, 6)
    now = dt.datetime(2025, 1, 1)
    assert pipeline.catch_up(spark, tables, ns, root, start, mid, now) == mid
    assert pipeline.catch_up(spark, tables, ns, root, start, end, now) == end  # resumes after mid
    stored = spark.table(f"{ns}.fact_sales").select("period", "counterparty_source_id", "drawing", "shipped_qty")
    want = catch_up_fact(tables["extracts"], start, end).select("period", "counterparty_source_id", "drawing", "shipped_qty")
    assert rows(stored) == rows(want)
