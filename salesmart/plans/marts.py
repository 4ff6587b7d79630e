"""Reporting marts over the combined fact: sales, dense grid, catalogue and classified."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import rules
from salesmart.functions.classify import market_group, plant
from salesmart.functions.cleanse import code_key, fold_leading_homoglyphs, normalize_name
from salesmart.operators.measures import monthly_sum, running_year_sum
from salesmart.schemas import CLASSIFIED_MART_COLUMNS, SALES_KEY, SALES_MART_COLUMNS

YTD_KEY = [k for k in SALES_KEY if k != "variant"]


def observed_months(fact: DataFrame) -> DataFrame:
    """Distinct fact periods: one row per calendar month, a bounded table."""
    return fact.select(F.col("period").alias("month")).distinct()


def sales_mart(fact: DataFrame, prior_year: str = "shifted") -> DataFrame:
    """Monthly units per key with last year's units and year-to-date sums of both.

    ``prior_year="shifted"`` attaches the same key's units 12 months earlier and
    also keeps rows that only have last year's units.  Instead of a dense
    months x keys grid it unions the monthly sums with a copy shifted by 12 months
    and regroups, so it handles at most twice the monthly sums.
    ``prior_year="as_written"`` reproduces the earlier published report, whose prior-year
    join never matched: only rows with units, both prior-year columns NULL.
    Year-to-date sums run over the key without variant, so variants of one
    drawing share them.
    """
    monthly = monthly_sum(fact, "period", SALES_KEY, "shipped_qty")
    months = observed_months(fact)
    if prior_year == "as_written":
        rows = monthly.where(F.col("units").isNotNull()).withColumns({
            "units_py": F.lit(None).cast("bigint"), "_yr": F.year("month")})
    else:
        current = monthly.withColumn("units_py", F.lit(None).cast("bigint"))
        shifted = monthly.select(
            F.add_months("month", 12).alias("month"), *SALES_KEY,
            F.lit(None).cast("bigint").alias("units"), F.col("units").alias("units_py"),
        )
        # one exchange on (year, key without variant) serves the regrouping and the window
        rows = (
            current.unionByName(shifted)
            .withColumn("_yr", F.year("month"))
            .repartition("_yr", *YTD_KEY)
            .groupBy("_yr", "month", *SALES_KEY)
            .agg(F.max("units").alias("units"), F.max("units_py").alias("units_py"))
            .where(F.col("units").isNotNull() | F.col("units_py").isNotNull())
            # months never observed in the fact do not appear; one row per month
            .join(F.broadcast(months), "month", "left_semi")
        )
    out = rows.withColumns({
        "units_ytd": running_year_sum("units", "month", YTD_KEY, year="_yr"),
        "units_pytd": running_year_sum("units_py", "month", YTD_KEY, year="_yr"),
    })
    if prior_year == "as_written":
        out = out.withColumn("units_pytd", F.lit(None).cast("bigint"))
    return out.select(
        *SALES_MART_COLUMNS[:6],
        *[F.col(c).cast("bigint").alias(c) for c in ("units", "units_py", "units_ytd", "units_pytd")],
    )


def sales_grid(fact: DataFrame) -> DataFrame:
    """Every observed month crossed with every observed key; gaps are NULL, not 0.

    The month list is bounded by the calendar, so it is taken to the driver once.  Each
    key is expanded with the months it lacks, and the monthly sums fill the others, so
    only monthly sums shuffle, never the grid, which is many times larger.
    """
    months = [r[0] for r in observed_months(fact).collect()]
    month_array = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    monthly = monthly_sum(fact, "period", SALES_KEY, "shipped_qty").withColumn("units", F.col("units").cast("bigint"))
    # collect_set leaves a missing month out
    undated = F.when(F.bool_or(F.isnull("month")), F.array(F.lit(None))).otherwise(F.array()).cast("array<date>")
    seen = monthly.groupBy(*SALES_KEY).agg(F.concat(F.collect_set("month"), undated).alias("seen"))
    gaps = seen.select(F.explode(F.array_except(month_array, "seen")).alias("month"), *SALES_KEY, F.lit(None).cast("bigint").alias("units"))
    return gaps.unionByName(monthly)


def eligible_catalogue(catalogue: DataFrame, manufacturer: str = rules.CATALOGUE_MANUFACTURER,
                       excluded_product: str = rules.CATALOGUE_EXCLUDED_PRODUCT) -> DataFrame:
    """Catalogue rows of the kit maker, kit products only; NULL maker or product never qualifies."""
    return catalogue.where((normalize_name("manufacturer") == F.lit(manufacturer)) & (F.col("product") != F.lit(excluded_product)))


CATALOGUE_COLUMNS = ["product_id", "model", "code65", "manufacturer", "product", "division"]


def catalogue_matches(drawings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every (drawing, catalogue product) match by exact model or by normalised product code.

    The rule ``drawing = model OR (code(drawing) = fold(code65) AND model <> '')``
    would plan as a nested-loop join, so it runs as two equi-joins made disjoint by
    ``drawing <> model`` in the second arm and concatenated without deduplication.
    """
    cat = eligible_catalogue(catalogue).select(*CATALOGUE_COLUMNS)
    d = drawings.select("drawing").where(F.col("drawing").isNotNull()).distinct()
    by_model = d.join(cat, d["drawing"] == cat["model"])
    cat2 = cat.where(F.col("model") != "").withColumn("_code", fold_leading_homoglyphs("code65"))
    d2 = d.withColumn("_code", code_key("drawing"))
    by_code = d2.join(cat2, "_code").where(F.col("drawing") != F.col("model")).drop("_code")
    cols = ["drawing", *CATALOGUE_COLUMNS]
    return by_model.select(*cols).unionByName(by_code.select(*cols))


def classifier_lookup(catalogue: DataFrame, classifier: DataFrame,
                      property_name: str = rules.CLASS_PROPERTY) -> DataFrame:
    """Each catalogue product with its detailed class (NULL without one, two rows for two)."""
    classes = classifier.where(F.col("property_name") == F.lit(property_name)).select(
        fold_leading_homoglyphs("product_name", "А").alias("_key"), F.col("property_value").alias("product_class")
    )
    cat = catalogue.select("product_id", "code65").withColumn("_key", fold_leading_homoglyphs("code65", "А"))
    return cat.join(classes, "_key", "left").select("product_id", "code65", "product_class")


def classified_mart(sales: DataFrame, matches: DataFrame, classes: DataFrame) -> DataFrame:
    """Sales rows with catalogue product, class, market group and plant; no regrouping.

    Fan-out is kept on purpose: a drawing with two products gives two rows.  Products
    and classes, both small, are joined first, so the sales rows are joined once.
    """
    m = matches.select("drawing", "product_id", "code65", "manufacturer", "product",
                       F.col("division").alias("_cat_division"))
    c = classes.select(F.col("product_id").alias("_pid"), "product_class")
    products = m.join(c, m["product_id"] == c["_pid"], "left").withColumnRenamed("drawing", "_drawing")
    # rows without a drawing match nothing; keys of their own keep them from meeting in one task
    no_drawing = F.concat(F.lit("\0"), F.xxhash64("month", "counterparty", "variant").cast("string"))
    joined = sales.join(products, F.coalesce(sales["drawing"], no_drawing) == products["_drawing"], "left")
    money = F.lit(None).cast("decimal(12,2)")
    out = joined.select(
        "month", "direction",
        F.coalesce(F.col("division"), F.col("_cat_division")).alias("division"),
        "manufacturer", "product_class", "product", "code65", "units",
        money.alias("turnover"), money.alias("turnover_ex_vat"), money.alias("refund_ex_vat"),
        "units_py",
        money.alias("turnover_py"), money.alias("turnover_ex_vat_py"), money.alias("refund_ex_vat_py"),
        "units_ytd", "units_pytd",
        market_group("direction").alias("market_group"),
        plant("manufacturer").alias("plant"),
    )
    return out.select(*CLASSIFIED_MART_COLUMNS)


def sales_directions(fact: DataFrame) -> DataFrame:
    """The direction of each distinct (counterparty, country, code) of the fact."""
    return fact.select("counterparty", "country", "country_code", "direction").distinct()


def restated_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures of sales mart ``before`` that ``after`` shows differently, with both values.

    Only months that ``before`` shows count.  Keys compare exactly, NULL equal to NULL; a
    mart without a key has NULL figures for it.  Both marts are regrouped together, so no
    join on nullable keys is needed.
    """
    figures = ["units", "units_py", "units_ytd", "units_pytd"]
    months = before.select("month").distinct()  # one row per calendar month
    sides = [mart.select("month", *SALES_KEY, *[(F.col(f) if side == shown else F.lit(None).cast("bigint")).alias(f"{f}_{side}")
                                                for f in figures for side in ("before", "after")])
             for shown, mart in (("before", before), ("after", after.join(F.broadcast(months), "month", "left_semi")))]
    names = [f"{f}_{side}" for f in figures for side in ("before", "after")]
    both = sides[0].unionByName(sides[1]).groupBy("month", *SALES_KEY).agg(*[F.max(n).alias(n) for n in names])
    differs = reduce(lambda a, b: a | b, [~F.col(f"{f}_before").eqNullSafe(F.col(f"{f}_after")) for f in figures])
    return both.where(differs)
