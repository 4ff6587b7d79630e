"""Reconciliation and constraint checks, logged as audit rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import rules
from salesmart.functions.periods import month_start, ntz
from salesmart.plans.facts import unparsed_row_flag
from salesmart.session import store


def _mart_month_total(mart: DataFrame, month) -> DataFrame:
    return mart.where(F.col("month") == month).agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("t"))


def check_source_total(marts: dict[str, DataFrame], control_totals: DataFrame, as_of) -> DataFrame:
    """Each mart's units for the run month against the source control total.

    ``control_totals`` is the per-batch table of stage control totals; the month's
    latest batch is used, 0 when the month has no extract.
    """
    m = month_start(F.lit(as_of).cast("date"))
    # the month's source total as a scalar subquery
    source = control_totals.where((F.col("load_date") == m) & F.col("is_latest")).agg(
        F.coalesce(F.sum("units_total"), F.lit(0)).cast("bigint")).scalar()
    rows = []
    for name, mart in marts.items():
        rows.append(_mart_month_total(mart, m).select(
            F.lit(name).alias("table_name"),
            F.concat(F.col("t").cast("string"), F.lit("; "), source.cast("string")).alias("check_name"),
            F.lit(as_of).cast("date").cast("timestamp_ntz").alias("ts"),
            (F.col("t") == source).alias("check_result"),
        ))
    return reduce(DataFrame.unionByName, rows)


def check_fixed_total(marts: dict[str, DataFrame], now, year: int = rules.FIXED_CHECK_YEAR,
                      target: int = rules.FIXED_CHECK_TARGET) -> DataFrame:
    """Each mart's units of a fixed year against a known total; NULL when the year is empty."""
    rows = []
    for name, mart in marts.items():
        s = mart.where(F.year("month") == year).agg(F.sum("units").cast("bigint").alias("s"))
        rows.append(s.select(
            F.lit(name).alias("table_name"),
            F.concat(F.lit(f"comparison_with_target: {target}="), F.col("s").cast("string")).alias("check_name"),
            ntz(now).alias("ts"),
            (F.col("s") == F.lit(target)).alias("check_result"),
        ))
    return reduce(DataFrame.unionByName, rows)


def check_constraints(stage: DataFrame, fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Violation counts of declared keys, NOT NULL columns and references; 0 when clean."""
    blank_id = F.col("counterparty_id").isNull() | (F.trim(F.col("counterparty_id")) == "")
    stage_counts = stage.agg(
        F.count(F.when(blank_id, 1)).alias("counterparty_id_missing"),
        F.count(F.when(F.col("division").isNull() | (F.col("division") == ""), 1)).alias("division_missing"),
        F.count(F.when(F.col("country").isNull() & F.col("country_code").isNull(), 1)).alias("country_missing"),
        F.count(F.when(unparsed_row_flag(stage), 1)).alias("value_unparsed"),
    )
    parties = store(stage.select("counterparty_id", "counterparty", "country", "country_code").distinct(), "parties")
    many_names = parties.where(~blank_id & F.col("counterparty").isNotNull()).groupBy("counterparty_id").agg(
        F.count_distinct("counterparty").alias("n")).agg(F.count(F.when(F.col("n") > 1, 1)).alias("v"))
    many_codes = parties.where(F.col("country").isNotNull()).groupBy("country").agg(
        (F.count_distinct("country_code") + F.max(F.col("country_code").isNull().cast("int"))).alias("n")
    ).agg(F.count(F.when(F.col("n") > 1, 1)).alias("v"))
    no_direction = fact.agg(F.count(F.when(F.col("direction").isNull(), 1)).alias("v"))
    repeated = catalogue.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.when(F.col("n") > 1, 1)).alias("v"))

    def one(df, name):
        return df.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("violations"))

    parts = [
        stage_counts.unpivot([], stage_counts.columns, "check", "violations"),  # all of them from one pass
        one(many_names, "counterparty_id_many_names"),
        one(many_codes, "country_many_codes"),
        one(no_direction, "direction_missing"),
        one(repeated, "catalogue_id_repeated"),
    ]
    return reduce(DataFrame.unionByName, parts)


def mart_reconciliation(control_totals: DataFrame, fact: DataFrame, sales: DataFrame,
                        classified: DataFrame) -> DataFrame:
    """Units per month from the raw stage through the fact to both marts."""
    stage_units = control_totals.where(F.col("is_latest")).select(
        F.col("load_date").alias("month"), F.col("units_total").alias("stage_units"))
    fact_units = fact.groupBy(F.col("period").alias("month")).agg(
        F.coalesce(F.sum("shipped_qty"), F.lit(0)).cast("bigint").alias("fact_units"))
    sales_units = sales.groupBy("month").agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("sales_units"))
    cls_units = classified.groupBy("month").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("classified_units"))
    out = (fact_units.join(stage_units, "month", "left")
           .join(sales_units, "month", "left")
           .join(cls_units, "month", "left"))
    s = F.coalesce(F.col("sales_units"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col("classified_units"), F.lit(0)).cast("bigint")
    return out.select(
        "month", F.col("stage_units").cast("bigint").alias("stage_units"), "fact_units",
        s.alias("sales_units"), c.alias("classified_units"),
        (F.col("stage_units") == s).alias("stage_matches_sales"),
        F.when(F.col("stage_units").isNotNull(), s == c).alias("sales_matches_classified"),
    )


def legacy_counterparty_matches(legacy_fact: DataFrame, counterparties: DataFrame, stage: DataFrame) -> DataFrame:
    """How each legacy counterparty name resolves: members, stage countries and fan-out."""
    names = legacy_fact.where(F.col("counterparty").isNotNull()).groupBy("counterparty").agg(
        F.count(F.lit(1)).alias("legacy_rows"))
    members = counterparties.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("counterparty")).agg(
        F.count(F.lit(1)).alias("members"))
    countries = stage.where(F.col("country").isNotNull() & F.col("counterparty").isNotNull()).groupBy(
        "counterparty").agg(F.count_distinct("country").alias("countries"))
    out = names.join(members, "counterparty", "left").join(countries, "counterparty", "left")
    m = F.coalesce(F.col("members"), F.lit(0))
    c = F.coalesce(F.col("countries"), F.lit(0))
    return out.select("counterparty", "legacy_rows", m.cast("bigint").alias("members"), c.cast("bigint").alias("countries"),
                      (F.greatest(m, F.lit(1)) * F.greatest(c, F.lit(1))).cast("bigint").alias("fan_out"))
