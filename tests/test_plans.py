"""Physical plan shapes: no nested-loop or Cartesian joins, no Python in the hot path, pushdown and pruning."""

import os

import pytest

import salesmart.queries as q

BAD = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["build_sales_fact", "combined_fact", "sales_mart", "classified_mart",
                                  "catalogue_matches", "catch_up_fact",
                                  "replay_dim_counterparty", "extract_version_changes", "mart_reconciliation"])
def test_no_nested_loops_or_python(spark, folder, capsys, name):
    text = plan_text(getattr(q, name)(spark, folder), capsys)
    for op in BAD:
        assert op not in text, f"{name} plans a {op}"


def test_stage_as_of_pushes_the_time_filter(spark, folder, capsys):
    text = plan_text(q.stage_as_of(spark, folder), capsys)
    assert "PushedFilters: [IsNotNull(extracted_at), LessThanOrEqual(extracted_at" in text


def test_sales_mart_window_shares_the_regrouping_exchange(spark, folder, capsys):
    text = plan_text(q.sales_mart(spark, folder), capsys, "simple")
    exchanges = [line for line in text.splitlines() if "Exchange" in line and "hashpartitioning(_yr" in line]
    # the regrouping and the year-to-date window run on one exchange
    assert len(exchanges) == 1


@pytest.mark.parametrize("name, scans", [("sales_mart", 0), ("classified_mart", 0), ("mart_reconciliation", 2)])
def test_marts_read_stored_units_not_the_extract_log(spark, folder, capsys, name, scans):
    text = plan_text(getattr(q, name)(spark, folder), capsys, "simple")
    assert sum("FileScan" in line and "kit_sales_extracts" in line for line in text.splitlines()) <= scans


def test_fact_rows_do_not_shuffle_to_find_names(spark, folder, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # the extract log is larger, the stored members are smaller
    try:
        text = plan_text(q.build_sales_fact(spark, folder), capsys, "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in text and "hashpartitioning(counterparty" not in text


def test_the_dense_grid_is_never_shuffled(spark, folder, capsys):
    lines = plan_text(q.sales_grid(spark, folder), capsys, "simple").splitlines()
    grown = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert not any("Exchange" in line for line in lines[:grown])


def test_version_changes_shuffle_digests_not_records(spark, folder, capsys):
    text = plan_text(q.extract_version_changes(spark, folder), capsys, "simple")
    assert not any("Exchange" in line and "kit_name" in line for line in text.splitlines())
