"""Entity resolution, demand forecast and class suggestions."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from salesmart.plans import insights
from salesmart.plans.marts import classifier_lookup
from salesmart.schemas import STAGE_SCHEMA


def stage_of(spark, pairs):
    rows = []
    for cid, name in pairs:
        r = {c: None for c in STAGE_SCHEMA.fieldNames()}
        r.update(extracted_at=dt.datetime(2023, 2, 5), load_date=dt.date(2023, 1, 1), counterparty_id=cid, counterparty=name)
        rows.append(tuple(r[c] for c in STAGE_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, STAGE_SCHEMA)


def test_entity_resolution_links_ids_through_names(spark):
    # made-up firms: 10 and 11 share a normalised name; 11 and 12 share an id; 20 stands alone
    pairs = [("11", "Firm X, LLC"), ("10", "FIRM-X LLC"), ("11", "Other name"), ("12", "other  NAME"),
             ("20", "Alone"), (None, "Firm X LLC"), ("  ", "Alone")]
    for seed in (1, 2):
        random.Random(seed).shuffle(pairs)
        got = {r.counterparty_id: (r.cluster_id, r.ids_in_cluster, r.names_in_cluster)
               for r in insights.counterparty_entity_resolution(stage_of(spark, pairs)).collect()}
        assert got == {"10": ("10", 3, 2), "11": ("10", 3, 2), "12": ("10", 3, 2), "20": ("20", 1, 1)}


def test_forecast_of_a_steady_and_a_seasonal_series(spark):
    rows = []
    for i in range(24):
        month = dt.date(2022 + i // 12, i % 12 + 1, 1)
        rows.append((month, "D", "STEADY", 10))
        rows.append((month, "D", "SEASONAL", 24 if month.month == 1 else 0))
    fact = spark.createDataFrame(rows, "period date, direction string, drawing string, shipped_qty long")
    out = {(r.drawing, r.month): r.forecast_units for r in insights.forecast_kit_demand(fact).collect()}
    assert all(out[("STEADY", dt.date(2024, m, 1))] == 10.0 for m in range(1, 7))
    assert out[("SEASONAL", dt.date(2024, 1, 1))] == 13.0 and out[("SEASONAL", dt.date(2024, 2, 1))] == 1.0


def test_forecast_beats_zero_on_held_out_months(spark, data_root):
    import salesmart.queries as q
    fact = q.combined_fact(spark, os.path.join(data_root, "sf0.01"))
    last = fact.agg(F.max("period")).first()[0]
    cutoff = (last.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    for _ in range(5):
        cutoff = (cutoff - dt.timedelta(days=1)).replace(day=1)
    train = fact.where(F.col("period") <= F.lit(cutoff))
    actual = fact.where(F.col("period") > F.lit(cutoff)).groupBy("direction", "drawing", F.col("period").alias("month")).agg(
        F.sum("shipped_qty").alias("actual"))
    fc = insights.forecast_kit_demand(train)
    joined = fc.join(actual, ["direction", "drawing", "month"], "left").fillna({"actual": 0}).collect()
    # the forecast is a mean, so it is judged by squared error and by total volume
    model_sq = sum((r.forecast_units - r.actual) ** 2 for r in joined)
    zero_sq = sum(r.actual ** 2 for r in joined)
    volume_gap = abs(sum(r.forecast_units for r in joined) - sum(r.actual for r in joined))
    assert joined and model_sq < zero_sq and volume_gap < sum(r.actual for r in joined)


def test_class_suggestions_beat_the_majority_class_on_held_out_products(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    catalogue = spark.read.parquet(f"{folder}/product_catalogue.parquet")
    classes = classifier_lookup(catalogue, spark.read.parquet(f"{folder}/product_classifier.parquet"))
    labelled = classes.where("product_class IS NOT NULL").dropDuplicates(["product_id"])
    held = labelled.where(F.xxhash64("product_id") % 5 == 0)
    train = classes.join(held.select("product_id"), "product_id", "left_anti")
    suggested = insights.suggest_product_class(catalogue, train)
    scored = held.join(suggested.select("product_id", "suggested_class"), "product_id").collect()
    accuracy = sum(r.suggested_class == r.product_class for r in scored) / len(scored)
    majority = held.groupBy("product_class").count().orderBy(F.desc("count")).first()["count"] / held.count()
    assert accuracy > majority


def test_forecast_backtest_against_plain_sums(spark):
    import random

    from salesmart.plans.insights import forecast_backtest
    # made-up sales of 2023-01 to 2024-12 (month number, direction, drawing, units); "late" only sells in held-out months
    draw = random.Random(3)
    sales = [(m, d, k, draw.randrange(9)) for m in range(24) for d in ("a", None) for k in ("x", "y", None) if draw.random() < 0.7]
    sales += [(20, "late", "z", 4), (23, "a", "x", None), (2, "early", "z", 5)]
    rows = [(dt.date(2023 + m // 12, m % 12 + 1, 1), d, k, n) for m, d, k, n in sales]
    got = {r.direction: r for r in forecast_backtest(spark.createDataFrame(rows, "period date, direction string, drawing string, shipped_qty long")).collect()}

    def units(d, k, months):
        return sum(n or 0 for m, e, j, n in sales if (e, j) == (d, k) and m in months)

    assert set(got) == {"a", None, "late", "early"}
    for d, row in got.items():
        miss, total = [0.0, 0.0, 0.0], 0
        for k in {k for _, e, k, _ in sales if e == d}:
            for m in range(18, 24):
                actual, year_ago = units(d, k, [m]), units(d, k, [m - 12])
                mean = units(d, k, range(6, 18)) / 12
                for i, forecast in enumerate((0.5 * year_ago + 0.5 * mean, year_ago, units(d, k, [17]))):
                    miss[i] += abs(forecast - actual)
                total += actual
        assert row.actual_units == total
        for value, m in zip((row.model_wape, row.same_month_wape, row.last_month_wape), miss):
            assert value is None if total == 0 else abs(value - m / total) < 0.01
