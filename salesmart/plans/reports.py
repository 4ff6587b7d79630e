"""Analytical reports over the stage and the fact.

All are declarative aggregations: partial (map-side) aggregation keeps hot keys,
such as a counterparty with a tenth of all rows, from reaching one task as raw
rows, and every global figure is a one-row aggregate rather than a collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import rules
from salesmart.functions.classify import market_group
from salesmart.functions.cleanse import is_white, parse_decimal_text, trim_white
from salesmart.functions.periods import month_start, months_between_months
from salesmart.operators.joins import join_null_safe


def units_by_direction_month(fact: DataFrame) -> DataFrame:
    """Units, rows and active counterparties per month and direction."""
    return fact.groupBy(F.col("period").alias("month"), "direction").agg(
        F.sum("shipped_qty").alias("units"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("counterparty").alias("counterparties"),
    ).select("month", market_group("direction").alias("market_group"), "direction",
             F.col("units").cast("bigint").alias("units"), "rows", "counterparties")


def revenue_by_counterparty_year(fact: DataFrame) -> DataFrame:
    """Revenue, cost and units per year, counterparty and currency (currencies never mixed)."""
    return fact.groupBy(F.year("period").alias("year"), "counterparty", "currency").agg(
        F.sum("revenue").cast("decimal(21,3)").alias("revenue"),
        F.sum("cost_amount").cast("decimal(21,3)").alias("cost_amount"),
        F.sum("shipped_qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("rows"),
    )


def top_drawings_per_year(fact: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The k best-selling drawings of each year; ties by drawing in code-point order.

    Ranking runs in two rounds over per-(year, drawing) totals: first within hash
    buckets of the drawing, keeping each bucket's k best, then within the year
    over at most k x ``buckets`` survivors.  No task ever ranks a whole year.
    """
    totals = fact.where(F.col("drawing").isNotNull()).groupBy(F.year("period").alias("year"), "drawing").agg(
        F.sum(F.coalesce(F.col("shipped_qty"), F.lit(0))).cast("bigint").alias("units")
    )
    order = [F.col("units").desc(), F.col("drawing").asc()]
    bucket = F.pmod(F.xxhash64("drawing"), F.lit(buckets))
    local = totals.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("year", "_b").orderBy(*order))).where(F.col("_r") <= k)
    rank = F.row_number().over(Window.partitionBy("year").orderBy(*order))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "year", F.col("rank").cast("int").alias("rank"), "drawing", "units")


def yoy_units_by_direction(fact: DataFrame) -> DataFrame:
    """Units per year and direction with the previous year's units and the change in percent."""
    yearly = fact.groupBy(F.year("period").alias("year"), "direction").agg(
        F.sum("shipped_qty").cast("bigint").alias("units"))
    prev = yearly.select((F.col("year") + 1).alias("year"), "direction", F.col("units").alias("units_prev"))
    joined = join_null_safe(yearly, prev, ["year", "direction"], "left")
    change = F.when(F.col("units_prev") != 0,
                    (F.col("units") - F.col("units_prev")).cast("double") * 100.0 / F.col("units_prev").cast("double"))
    return joined.select("year", "direction", "units", "units_prev", change.alias("change_pct"))


def net_price_consistency(fact: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Fact rows whose discounted price differs from price x (1 - discount / 100) by more than the tolerance."""
    expected = F.round(F.col("price") * (F.lit(1) - F.col("discount_pct") / F.lit(100)), 3).try_cast("decimal(11,3)")
    f = fact.where(F.col("price").isNotNull() & F.col("discount_pct").isNotNull() & F.col("net_price").isNotNull())
    f = f.withColumn("expected", expected)
    diff = (F.col("net_price") - F.col("expected")).cast("decimal(12,3)")
    return f.where(F.abs(F.col("net_price") - F.col("expected")) > F.lit(tolerance).cast("decimal(4,2)")).select(
        "period", "annex_id", "drawing", "price", "discount_pct", "net_price", "expected", diff.alias("difference"))


def late_reported_shipments(fact: DataFrame) -> DataFrame:
    """Rows and units loaded in a later month than they shipped, by lag in months."""
    lag = months_between_months("ship_month", "period")
    return fact.where(F.col("ship_month").isNotNull()).withColumn("lag_months", lag).where(
        F.col("lag_months") > 0).groupBy("period", "lag_months").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("shipped_qty").cast("bigint").alias("units"))


def contract_to_shipment_lag(fact: DataFrame) -> DataFrame:
    """Distribution of months from contract month to shipment month, per year."""
    lag = months_between_months("contract_month", "ship_month")
    return fact.where(F.col("contract_month").isNotNull() & F.col("ship_month").isNotNull()).groupBy(
        F.year("period").alias("year"), lag.alias("lag_months")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("shipped_qty").cast("bigint").alias("units"))


def fx_rates_by_month(fact: DataFrame) -> DataFrame:
    """Distinct exchange rates per shipment month and currency, to spot inconsistent rates."""
    rate = parse_decimal_text("fx_rate")
    f = fact.where(F.col("ship_month").isNotNull()).withColumn("_rate", rate).where(F.col("_rate").isNotNull())
    return f.groupBy(month_start("ship_month").alias("month"), "currency").agg(
        F.count_distinct("_rate").alias("rates"),
        F.min("_rate").try_cast("decimal(12,4)").alias("min_rate"),
        F.max("_rate").try_cast("decimal(12,4)").alias("max_rate"),
        F.count(F.lit(1)).alias("rows"),
    )


def legacy_current_overlap_diff(legacy_fact: DataFrame, current_fact: DataFrame,
                                lo: str = "2021-08-01", hi: str = rules.LEGACY_LAST_MONTH) -> DataFrame:
    """Legacy against current units per month over the range both feeds cover."""
    def per_month(df, name):
        return df.where(F.col("period").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).groupBy(
            F.col("period").alias("month")).agg(F.sum("shipped_qty").cast("bigint").alias(name))
    joined = per_month(legacy_fact, "legacy_units").join(per_month(current_fact, "current_units"), "month", "full")
    return joined.select("month", "legacy_units", "current_units",
                         (F.col("current_units") - F.col("legacy_units")).alias("difference"))


def annex_completion(fact: DataFrame) -> DataFrame:
    """Per annex: ordered against shipped units across all months, with completion percent."""
    agg = fact.where(F.col("annex_id").isNotNull()).groupBy("annex_id").agg(
        F.max("ordered_qty").alias("ordered"),
        F.sum("shipped_qty").cast("bigint").alias("shipped"),
        F.count_distinct(month_start("ship_month")).alias("months"),
    )
    pct = F.when(F.col("ordered") != 0,
                 F.round(F.col("shipped").cast("decimal(20,0)") * F.lit(100) / F.col("ordered").cast("decimal(20,0)"), 0))
    return agg.select("annex_id", "ordered", "shipped", "months", pct.cast("bigint").alias("completion_pct"))


def country_code_conflicts(stage: DataFrame) -> DataFrame:
    """Country names grouped by normalised spelling, with their spellings and codes."""
    code_ok = F.col("country_code").isNotNull() & (F.trim(F.col("country_code")) != "")
    return stage.where(F.col("country").isNotNull()).groupBy(F.upper(trim_white("country")).alias("norm")).agg(
        F.sort_array(F.collect_set("country")).alias("spellings"),
        F.sort_array(F.collect_set(F.when(code_ok, F.col("country_code")))).alias("codes"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~code_ok, 1)).alias("missing_code_rows"),
    )


def division_coverage(stage: DataFrame) -> DataFrame:
    """Share of stage rows per load month without a usable division."""
    missing = F.col("division").isNull() | is_white("division")
    return stage.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(missing, 1)).alias("missing")
    ).withColumn("missing_share", F.col("missing").cast("double") / F.col("rows").cast("double"))


def counterparty_name_changes(stage: DataFrame) -> DataFrame:
    """Source ids seen under more than one exact name, with when each name was seen."""
    usable = F.col("counterparty_id").isNotNull() & (F.trim(F.col("counterparty_id")) != "") & F.col(
        "counterparty").isNotNull()
    per_name = stage.where(usable).groupBy("counterparty_id", F.col("counterparty").alias("name")).agg(
        F.min("load_date").alias("first_month"), F.max("load_date").alias("last_month"),
        F.count(F.lit(1)).alias("rows"))
    # one row per (id, name): the per-id window is small
    names = F.count(F.lit(1)).over(Window.partitionBy("counterparty_id"))
    return per_name.withColumn("names", names).where(F.col("names") >= 2)


def approx_distinct_annexes(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct annexes per month and direction.

    ``rsd=0.01`` keeps the error far inside a 5% bound; the sketch is mergeable, so
    the count is pre-aggregated on every partition.
    """
    return fact.groupBy("period", "direction").agg(
        F.approx_count_distinct("annex_id", rsd).cast("double").alias("approx_annexes"))


def approx_net_price_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the discounted price per drawing."""
    f = fact.where(F.col("drawing").isNotNull() & F.col("net_price").isNotNull())
    q = F.percentile_approx(F.col("net_price").cast("double"), [0.5, 0.9], accuracy)
    return f.groupBy("drawing").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "drawing", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitter_drawings(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Drawings with at least ``share`` of all positive shipped units.

    Per-drawing totals are a partial aggregate; the grand total is a scalar
    subquery over those totals, whose shuffle Spark reuses, so the fact is read once.
    Totals are exact, which satisfies any approximation bound.
    """
    f = fact.where(F.col("drawing").isNotNull() & (F.col("shipped_qty") > 0))
    per = f.groupBy("drawing").agg(F.sum("shipped_qty").cast("double").alias("approx_units"))
    # grand total as a scalar subquery over the per-drawing totals
    total = per.agg(F.sum("approx_units")).scalar()
    return per.where(F.col("approx_units") >= total * share).select(
        "drawing", "approx_units", (F.col("approx_units") / total).alias("share"))


def unmatched_catalogue_drawings(fact: DataFrame, matches: DataFrame) -> DataFrame:
    """Sold drawings without any catalogue match, with their volume and period span."""
    f = fact.where(F.col("drawing").isNotNull()).join(matches.select("drawing").distinct(), "drawing", "left_anti")
    return f.groupBy("drawing").agg(
        F.sum("shipped_qty").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def catalogue_fanout(fact: DataFrame, matches: DataFrame) -> DataFrame:
    """Drawings matched by several products and the units a per-match join overcounts."""
    per = matches.groupBy("drawing").agg(
        F.count(F.lit(1)).alias("matches"), F.sort_array(F.collect_list("product_id")).alias("product_ids")
    ).where(F.col("matches") >= 2)
    units = fact.where(F.col("drawing").isNotNull()).groupBy("drawing").agg(
        F.sum(F.coalesce(F.col("shipped_qty"), F.lit(0))).cast("bigint").alias("units"))
    out = per.join(units, "drawing", "left").withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("bigint"))
    return out.select("drawing", "matches", "units", (F.col("units") * (F.col("matches") - 1)).alias("extra_units"),
                      "product_ids")


def order_book(fact: DataFrame) -> DataFrame:
    """Open units per direction and month: opening + contracted - shipped = closing.

    An annex counts with its greatest ordered quantity in the month it was contracted (or
    first shipped, without a contract month) and has the direction of its latest rows.
    The book can be negative, as annexes may ship before their contract month.
    """
    rows = fact.where(F.col("annex_id").isNotNull()).withColumn("shipped_in", F.coalesce(month_start("ship_month"), F.col("period")))
    sales = rows.groupBy("annex_id", "period", "shipped_in").agg(
        F.min("direction").alias("direction"), F.max("ordered_qty").alias("ordered"), F.min("contract_month").alias("contract_month"), F.sum("shipped_qty").alias("shipped"))
    # of the latest period with a direction, the smallest one
    latest = F.min(F.when(F.col("direction").isNotNull(), F.struct((-F.unix_date("period")).alias("age"), "direction")))
    annexes = sales.groupBy("annex_id").agg(latest["direction"].alias("direction"), F.max("ordered").alias("ordered"),
                                            F.coalesce(month_start(F.min("contract_month")), F.min("shipped_in")).alias("month"))
    none = F.lit(0).cast("bigint")
    contracted = annexes.select("direction", "month", F.coalesce("ordered", none).alias("contracted"), none.alias("shipped"))
    shipped = sales.select("annex_id", F.col("shipped_in").alias("month"), F.coalesce("shipped", none).alias("shipped")).join(
        annexes.select("annex_id", "direction"), "annex_id").select("direction", "month", none.alias("contracted"), "shipped")
    months = contracted.unionByName(shipped).groupBy("month", "direction").agg(F.sum("contracted").alias("contracted"), F.sum("shipped").alias("shipped"))
    change = F.col("contracted") - F.col("shipped")
    closing = F.sum(change).over(Window.partitionBy("direction").orderBy("month"))  # one row per month
    return months.withColumn("closing", closing).select("month", "direction", (F.col("closing") - change).alias("opening"), "contracted", "shipped", "closing")
