"""Golden cases for the sales mart, the contracting report and catalogue matching."""

import datetime as dt

from pyspark.sql import functions as F
from salesmart.plans import marts

D = dt.date
FACT_DDL = ("period date, division string, counterparty string, drawing string, variant string, direction string, "
            "shipped_qty long")


def sales_fact(spark):
    rows = [
        (D(2022, 1, 1), "K1", "A", 10), (D(2022, 2, 1), "K1", "A", 5), (D(2022, 3, 1), "K1", "A", 8),
        (D(2023, 1, 1), "K1", "A", 3), (D(2023, 1, 1), "K1", "B", 4), (D(2023, 2, 1), "K2", "A", 7),
        (D(2023, 2, 1), "K3", "A", None),
    ]
    # one counterparty and direction; a NULL division exercises null-safe keys
    return spark.createDataFrame([(p, None, "Firm", d, v, "СНГ-Россия", q) for p, d, v, q in rows], FACT_DDL)


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sales_mart_golden(spark):
    got = rows_of(marts.sales_mart(sales_fact(spark)),
                  ["month", "drawing", "variant", "units", "units_py", "units_ytd", "units_pytd"])
    assert got == [
        (D(2022, 1, 1), "K1", "A", 10, None, 10, None),
        (D(2022, 2, 1), "K1", "A", 5, None, 15, None),
        (D(2022, 3, 1), "K1", "A", 8, None, 23, None),
        (D(2023, 1, 1), "K1", "A", 3, 10, 7, 10),
        (D(2023, 1, 1), "K1", "B", 4, None, 7, 10),
        (D(2023, 2, 1), "K1", "A", None, 5, 7, 15),
        (D(2023, 2, 1), "K2", "A", 7, None, 7, None),
    ]


def test_sales_mart_as_written_golden(spark):
    got = rows_of(marts.sales_mart(sales_fact(spark), prior_year="as_written"),
                  ["month", "drawing", "variant", "units", "units_py", "units_ytd", "units_pytd"])
    assert got == [
        (D(2022, 1, 1), "K1", "A", 10, None, 10, None),
        (D(2022, 2, 1), "K1", "A", 5, None, 15, None),
        (D(2022, 3, 1), "K1", "A", 8, None, 23, None),
        (D(2023, 1, 1), "K1", "A", 3, None, 7, None),
        (D(2023, 1, 1), "K1", "B", 4, None, 7, None),
        (D(2023, 2, 1), "K2", "A", 7, None, 7, None),
    ]


def test_sales_grid_gaps_are_null(spark):
    grid = marts.sales_grid(sales_fact(spark))
    assert grid.count() == 5 * 4  # five observed months x four observed keys
    assert grid.where(F.col("units") == 0).count() == 0


def test_sales_grid_keeps_each_cell_once_with_a_missing_month(spark):
    fact = sales_fact(spark)
    grid = marts.sales_grid(fact.unionByName(fact.limit(1).withColumn("period", F.lit(None).cast("date"))))
    assert grid.count() == grid.distinct().count() == 6 * 4


def contracting_inputs(spark, extra_kind=False):
    rows = [
        ("X", D(2023, 6, 1), D(2023, 5, 1), 2), ("X", D(2023, 7, 1), D(2023, 5, 1), 3),
        ("X", D(2023, 6, 1), D(2023, 6, 1), 30), ("X", D(2023, 5, 1), D(2023, 6, 1), 10),
        ("X", D(2023, 7, 1), D(2023, 6, 1), 5), ("X", D(2023, 6, 1), D(2023, 7, 1), 4),
        ("X", D(2023, 6, 1), D(2022, 10, 1), 100), ("Z", D(2023, 3, 1), D(2023, 3, 1), 9),
    ]
    fact = spark.createDataFrame(rows, "direction string, contract_month date, ship_month date, shipped_qty long")
    ts = dt.datetime
    plan_rows = [
        ("X", ts(2023, 6, 11, 8, 0, 5), 50), ("Y", ts(2023, 6, 11, 8, 0, 40), 20), ("X", ts(2023, 6, 11, 9, 0, 0), 99),
    ]
    plans = [(D(2023, 6, 10), t, d, None, "ГАЗ ПАО ", None, "Неизвестно", "Комплекты", p, None, None, None, None)
             for d, t, p in plan_rows]
    if extra_kind:
        plans.append((D(2023, 6, 10), ts(2023, 6, 11, 7, 0, 0), "X", None, "ГАЗ ПАО ", None, "Неизвестно", "Другое",
                      1, None, None, None, None))
    plans_df = spark.createDataFrame(plans, "plan_date date, ts timestamp_ntz, direction string, dealer string, "
                                            "manufacturer string, city string, payment_kind string, product_kind string, "
                                            "plan long, plan_w1 long, plan_w2 long, plan_w3 long, plan_w4 long")
    return fact, plans_df


CAT_DDL = "product_id long, model string, code65 string, manufacturer string, product string, division string"


def test_catalogue_matches_golden(spark):
    drawing = "A21-0012345"
    cat = [
        (1, drawing, "X", "ГАЗ ПАО", "Кабина", "Div"),            # model equals the drawing
        (2, "OTHER", "А21-12345", "газ пао", "Кабина", None),      # Cyrillic А code, other model
        (3, "", "A21-12345", "ГАЗ ПАО", "Кабина", None),           # blank model disables both arms
        (4, None, "A21-12345", "ГАЗ ПАО", "Кабина", None),         # NULL model too
        (5, drawing, "A21-12345", "ГАЗПАО", "Кабина", None),       # both arms: one match
        (6, drawing, None, "ПАЗ", "Кабина", None),                 # other manufacturer
        (7, drawing, None, "ГАЗ ПАО", "Комплект автомобил", None),  # excluded product
        (8, drawing, None, "ГАЗ ПАО", None, None),                 # NULL product
    ]
    catalogue = spark.createDataFrame(cat, CAT_DDL)
    drawings = spark.createDataFrame([(drawing,), (drawing,), (None,), ("B1-0000001",)], "drawing string")
    got = sorted(r.product_id for r in marts.catalogue_matches(drawings, catalogue).collect())
    assert got == [1, 2, 5]


def test_catalogue_matches_equal_or_join(spark, data_root):
    """The two-equi-join plan equals the literal OR join on real catalogue rows."""
    import os
    folder = os.path.join(data_root, "sf0.01")
    catalogue = spark.read.parquet(f"{folder}/product_catalogue.parquet")
    drawings = spark.read.parquet(f"{folder}/kit_sales_extracts.parquet").select(
        F.regexp_replace(F.regexp_replace("drawing", "^А", "A"), "^С", "C").alias("drawing")).distinct()
    fast = marts.catalogue_matches(drawings, catalogue)
    cat = marts.eligible_catalogue(catalogue)
    d = drawings.where(F.col("drawing").isNotNull())
    folded = F.regexp_replace(F.regexp_replace(cat["code65"], "^А", "A"), "^С", "C")
    naive = d.join(cat, (d["drawing"] == cat["model"]) | (
        (F.replace(d["drawing"], F.lit("-00"), F.lit("-")) == folded) & (cat["model"] != "")))
    cols = ["drawing", "product_id"]
    assert rows_of(fast, cols) == rows_of(naive.select(*cols), cols)
