"""Customer retention: firms that are new, kept, returned or lost each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import rules
from salesmart.functions.cleanse import clean_integer
from salesmart.operators.graph import connected_components
from salesmart.plans.insights import normalised_firm_name
from salesmart.session import store


def _nodes() -> tuple[F.Column, F.Column]:
    """A row's source id and its normalised firm name, as nodes of one graph; NULL where it has none."""
    usable = F.col("counterparty_id").isNotNull() & (F.trim("counterparty_id") != "")
    return F.when(usable, F.concat(F.lit("id "), "counterparty_id")), F.concat(F.lit("name "), normalised_firm_name(F.col("counterparty")))


def firm_units(stage: DataFrame, legacy_fact: DataFrame) -> DataFrame:
    """Shipped units per firm and calendar year over both feeds: (firm, year, units).

    Source ids and normalised names that occur together in the stage are one firm.  A sale
    belongs to the firm of its id, or of its name where it has none; sales with neither are
    left out.  Sales are summed per id or name and year before firms are looked up.
    """
    source, name = _nodes()
    links = stage.select(source.alias("a"), name.alias("b")).where("a is not null and b is not null").distinct()
    firms = store(connected_components(links, "a", "b"), "firms")
    current = stage.where(F.col("load_date") >= F.lit(rules.CURRENT_FIRST_MONTH).cast("date")).select(
        F.coalesce(source, name).alias("node"), F.year("load_date").alias("year"), clean_integer("shipped_qty").alias("units"))
    old = legacy_fact.where(F.col("period") <= F.lit(rules.LEGACY_LAST_MONTH).cast("date")).withColumn("counterparty_id", F.lit(None).cast("string")).select(
        name.alias("node"), F.year("period").alias("year"), F.col("shipped_qty").alias("units"))
    sums = current.unionByName(old).where("node is not null").groupBy("node", "year").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    return sums.join(firms, "node", "left").groupBy(F.coalesce("component", "node").alias("firm"), "year").agg(F.sum("units").alias("units"))


def counterparty_retention(stage: DataFrame, legacy_fact: DataFrame) -> DataFrame:
    """Firms and their units per year and status: (year, status, firms, units, units_py).

    A firm buys in a year if its units there add up to more than 0.  It is new in its first
    such year, kept if it also bought the year before, returned if it last bought earlier,
    and lost if it bought the year before but not now.
    """
    units = store(firm_units(stage, legacy_fact), "firm-units")
    none = F.lit(0).cast("bigint")
    years = units.select("firm", "year", "units", none.alias("units_py")).unionByName(
        units.select("firm", (F.col("year") + 1).alias("year"), none.alias("units"), F.col("units").alias("units_py")))
    years = years.groupBy("firm", "year").agg(F.sum("units").alias("units"), F.sum("units_py").alias("units_py"))
    first = F.min(F.when(F.col("units") > 0, F.col("year"))).over(Window.partitionBy("firm"))  # a firm has a row or two per year
    buys, bought = F.col("units") > 0, F.col("units_py") > 0
    status = F.when(buys & (F.col("first") == F.col("year")), "new").when(buys & bought, "kept").when(buys, "returned").when(bought, "lost")
    sold = units.where("units > 0").select("year").distinct()  # one row per calendar year
    rows = years.withColumn("first", first).withColumn("status", status).where("status is not null").join(F.broadcast(sold), "year", "left_semi")
    return rows.groupBy("year", "status").agg(F.count(F.lit(1)).alias("firms"), F.sum("units").alias("units"), F.sum("units_py").alias("units_py"))
