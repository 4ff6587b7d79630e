"""The scheduled day end to end over stored tables: consecutive runs, reruns and refusals."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

import salesmart.queries as q
from salesmart.plans import pipeline
from salesmart.sources.tables import CATALOGUE, CLASSIFIER, EXTRACTS, LEGACY, PLANS, read_table
from tests.compare import normalise
from tests.test_history import to_stage


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return {"extracts": read_table(spark, folder, EXTRACTS), "catalogue": read_table(spark, folder, CATALOGUE),
            "classifier": read_table(spark, folder, CLASSIFIER), "plans": read_table(spark, folder, PLANS)}


def snapshot(spark, table):
    return normalise([tuple(r) for r in spark.table(table).collect()])


def test_two_days_then_a_rerun(spark, tables, tmp_path):
    ns = "wh_" + uuid.uuid4().hex[:8]
    root = str(tmp_path / "wh")
    now = dt.datetime(2025, 1, 1)
    day1, day2 = dt.date(2024, 5, 20), dt.date(2024, 6, 15)
    audit1 = pipeline.daily_run(spark, tables, ns, root, day1, now).collect()
    fact_after_day1 = snapshot(spark, f"{ns}.fact_sales")
    ids_after_day1 = {r.source_id: r.id for r in spark.table(f"{ns}.dim_counterparty").collect()}
    pipeline.daily_run(spark, tables, ns, root, day2, now)
    # ids never change and months outside the second window stay as the first run left them
    ids_after_day2 = {r.source_id: r.id for r in spark.table(f"{ns}.dim_counterparty").collect()}
    assert all(ids_after_day2[k] == v for k, v in ids_after_day1.items())
    lo2, _ = pipeline.window_months(day2)
    old_months = [r for r in fact_after_day1 if r[-1] < lo2]
    assert [r for r in snapshot(spark, f"{ns}.fact_sales") if r[-1] < lo2] == old_months
    # a rerun of the same day changes no stored row except the appended audit log
    before = {t: snapshot(spark, f"{ns}.{t}") for t in ("stage_sales", "dim_counterparty", "dim_division",
                                                          "dim_country", "fact_sales", "mart_contracting")}
    pipeline.daily_run(spark, tables, ns, root, day2, now)
    after = {t: snapshot(spark, f"{ns}.{t}") for t in before}
    assert after == before
    assert len(audit1) == 4 and spark.table(f"{ns}.audit_checks").count() == 12


def test_fact_units_reconcile_with_stage_totals(spark, tables, tmp_path):
    ns = "wh_" + uuid.uuid4().hex[:8]
    day = dt.date(2024, 6, 15)
    audit = pipeline.daily_run(spark, tables, ns, str(tmp_path / "wh"), day, dt.datetime(2025, 1, 1))
    source = {r.table_name: r for r in audit.collect() if r.check_name and "; " in r.check_name}
    # the sales mart keeps every unit of the run month; the classified mart may count some twice
    assert source["sales_mart"].check_result is True


def test_contracting_reports_null_directions_and_refuses_other_null_keys(spark, tables, tmp_path):
    ns = "wh_" + uuid.uuid4().hex[:8]
    root = str(tmp_path / "wh")
    day = dt.date(2024, 6, 15)
    pipeline.daily_run(spark, tables, ns, root, day, dt.datetime(2025, 1, 1))
    # made-up plan rows for the frozen plan date, written with its first minute
    first = tables["plans"].where("plan_date = date'2024-06-10'").agg(F.min("ts")).first()[0]
    row = tables["plans"].limit(1).withColumns({"plan_date": F.lit(dt.date(2024, 6, 10)), "ts": F.lit(first).cast("timestamp_ntz"), "plan": F.lit(77).cast("long"),
                                                "product_kind": F.lit("Комплекты")})
    loose = row.withColumn("direction", F.lit(None).cast("string"))
    left_out = pipeline.write_contracting(spark, ns, tables["plans"].unionByName(loose), day).collect()
    assert [r.frozen_plan for r in left_out] == [77]
    stored = snapshot(spark, f"{ns}.mart_contracting")
    assert stored and spark.table(f"{ns}.mart_contracting").where("direction is null").count() == 0
    bad = row.withColumn("manufacturer", F.lit(None).cast("string"))
    with pytest.raises(pipeline.NotNullViolation):
        pipeline.write_contracting(spark, ns, tables["plans"].unionByName(bad), day)
    assert snapshot(spark, f"{ns}.mart_contracting") == stored


def test_history_survives_a_later_run_of_its_months(spark, tables, data_root, tmp_path):
    ns = "wh_" + uuid.uuid4().hex[:8]
    legacy = read_table(spark, os.path.join(data_root, "sf0.001"), LEGACY)
    now = dt.datetime(2025, 1, 1)
    audit = pipeline.daily_run(spark, {**tables, "legacy": legacy}, ns, str(tmp_path / "wh"), dt.date(2024, 6, 15), now).collect()
    fixed = [r for r in audit if "; " not in r.check_name]  # the fixed year's total
    assert fixed and all(r.check_result is not None for r in fixed)
    old = normalise([tuple(r) for r in spark.table(f"{ns}.fact_sales").where("source = 'legacy'").collect()])
    names = ["period", "counterparty", "country", "country_code", "direction", "drawing", "shipped_qty"]
    want = q.combined_fact(spark, os.path.join(data_root, "sf0.001")).where("source = 'legacy'").select(names)
    stored = pipeline.history_fact(spark, ns).where("source = 'legacy'").select(names)
    assert normalise([tuple(r) for r in stored.collect()]) == normalise([tuple(r) for r in want.collect()])
    for day in (dt.date(2022, 3, 15), dt.date(2022, 9, 15)):
        pipeline.stage_run(spark, tables["extracts"], ns, day)
        pipeline.load_dimensions(spark, ns, day, now)
        pipeline.restate_fact(spark, ns, day)
    assert normalise([tuple(r) for r in spark.table(f"{ns}.fact_sales").where("source = 'legacy'").collect()]) == old
    stray = legacy.limit(2).withColumns({"shipment_month": F.lit("09.2022"), "kit_drawing_number": F.lit("AB-1 kit")})
    assert pipeline.backfill_history(spark, legacy.unionByName(stray), ns).count() == 2


def test_stage_members_are_few_rows_that_name_the_same_firms(spark):
    row = (dt.datetime(2023, 2, 2), dt.date(2023, 1, 1), "01", "Alpha", "5")
    st = to_stage(spark, [row] * 50 + [(dt.datetime(2023, 3, 2), dt.date(2023, 2, 1), "01", "Beta", "5")])
    members = pipeline.stage_members(st)
    assert members.count() == 2
    assert [tuple(r) for r in pipeline.dimensions.counterparty_members(members).collect()] == [("01", "Beta")]


def test_contracting_history_fills_its_months(spark, tables, tmp_path):
    ns = "wh_" + uuid.uuid4().hex[:8]
    root = str(tmp_path / "wh")
    pipeline.daily_run(spark, tables, ns, root, dt.date(2024, 6, 15), dt.datetime(2025, 1, 1))
    pipeline.write_contracting_history(spark, ns, tables["plans"], "2024-01", "2024-06")
    months = {r.period for r in spark.table(f"{ns}.mart_contracting").select("period").distinct().collect()}
    assert months and months <= {dt.date(2024, m, 1) for m in range(1, 7)}
    from salesmart.plans.facts import quarantine_cells
    lo, hi = pipeline.window_months(dt.date(2024, 6, 15))
    window = spark.table(f"{ns}.stage_sales").where(F.col("load_date").between(F.lit(lo), F.lit(hi)))
    stored = spark.table(f"{ns}.fact_quarantine").select("load_date", "extracted_at", "annex_id", "column", "value")
    assert normalise([tuple(r) for r in stored.collect()]) == normalise(
        [tuple(r) for r in quarantine_cells(window).collect()])


def fetched_records(spark, ns):
    return spark.table(f"{ns}.stage_sales").where("load_date = '2025-01-01'").count()


def test_loading_the_history_again_changes_nothing(spark, tables, data_root, tmp_path):
    ns, root, now = "wh_" + uuid.uuid4().hex[:8], str(tmp_path / "wh"), dt.datetime(2025, 1, 1)
    tables = {**tables, "legacy": read_table(spark, os.path.join(data_root, "sf0.001"), LEGACY)}
    names = ("dim_counterparty", "dim_division", "dim_country", "fact_sales", "mart_sales")
    first = normalise([tuple(r) for r in pipeline.load_star_history(spark, tables, ns, root, now).collect()])
    before = {t: snapshot(spark, f"{ns}.{t}") for t in names}
    assert normalise([tuple(r) for r in pipeline.load_star_history(spark, tables, ns, root, now).collect()]) == first
    assert {t: snapshot(spark, f"{ns}.{t}") for t in names} == before
    assert spark.table(f"{ns}.audit_checks").count() == 4
