"""One scheduled day end to end, over stored layer tables.

Order: stage the six request months, load new dimension members, restate the
fact window, rebuild the marts, write the contracting report and append the
audit checks.  Each step reads what the previous one stored, so dimension ids
are fixed before the fact uses them, and every step can be rerun on its own.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import rules
from salesmart.functions.periods import next_month, ntz
from salesmart.operators.graph import bipartite_components
from salesmart.operators.projections import scan_month_window
from salesmart.plans import checks, contracting, dimensions, facts, marts, stage
from salesmart.plans.insights import counterparty_entity_resolution
from salesmart.schemas import CONTRACTING_COLUMNS, SALES_KEY
from salesmart.session import path_exists, store
from salesmart.sinks import warehouse as wh
from salesmart.sources import api


class NotNullViolation(RuntimeError):
    """A NOT NULL column of a mart would receive NULLs; the stored month is kept."""


def window_months(run_date: date, back: int = rules.RESTATE_BACK_MONTHS) -> tuple[date, date]:
    hi = run_date.replace(day=1)
    y, m = hi.year, hi.month - back
    while m < 1:
        y, m = y - 1, m + 12
    return date(y, m, 1), hi


def stage_run(spark: SparkSession, extracts: DataFrame, ns: str, run_date: date, clear: bool = False) -> None:
    """Land the run's six request months: each month's newest extract up to the end of the run day.

    A month without an extract keeps its stored rows, unless ``clear`` is set.
    """
    lo, hi = window_months(run_date)
    cutoff = datetime.combine(run_date + timedelta(days=1), datetime.min.time())
    fetched = stage.stage_before(extracts.where(F.col("load_date").between(F.lit(lo), F.lit(hi))), cutoff)
    if clear:
        wh.replace_month_range(fetched, f"{ns}.stage_sales", lo, hi, sort=["ship_month"])
    else:
        wh.replace_month(fetched, f"{ns}.stage_sales", sort=["ship_month"])


def known_counterparties(spark: SparkSession, ns: str) -> DataFrame:
    """Every source id ever stored, merged ones included: (source_id, name, member_id, id).

    ``member_id`` is the id it was stored under, ``id`` that of the member it belongs to now.
    """
    merged = spark.table(f"{ns}.merged_counterparties")
    alone = spark.table(f"{ns}.dim_counterparty").join(merged, "source_id", "left_anti")
    return alone.select("source_id", "name", F.col("id").alias("member_id"), "id").unionByName(merged)


MEMBER_FIELDS = ["load_date", "counterparty_id", "counterparty", "country", "country_code", "division"]


def stage_members(st: DataFrame) -> DataFrame:
    """The distinct firms, countries and divisions of stage rows per load month, stored: several steps need them, and the stage is wide."""
    return store(st.select(*MEMBER_FIELDS).distinct(), "stage-members")


def add_members(spark: SparkSession, ns: str, st: DataFrame, now: datetime) -> None:
    """Append the members that stage rows bring new to the three dimensions."""
    st = stage_members(st)
    for name, loader in (("dim_counterparty", dimensions.load_dim_counterparty),
                         ("dim_division", dimensions.load_dim_division),
                         ("dim_country", dimensions.load_dim_country)):
        table = f"{ns}.{name}"
        stored = spark.table(table)
        if name == "dim_counterparty":  # a merged source id is no new member, and its old id is not given out again
            stored = known_counterparties(spark, ns).select("source_id", F.col("member_id").alias("id"))
        wh.append_rows(store(loader(st, stored, now), name), table)


def load_dimensions(spark: SparkSession, ns: str, run_date: date, now: datetime) -> None:
    """Append new members seen in the run's stage months to the three dimensions."""
    add_members(spark, ns, scan_month_window(spark.table(f"{ns}.stage_sales"), "load_date", run_date), now)


def star_rows(spark: SparkSession, ns: str, st: DataFrame) -> DataFrame:
    """Fact rows of stage rows, with the ids of their stored dimension members."""
    return facts.build_sales_fact(
        st, known_counterparties(spark, ns), with_keys=True,
        divisions=spark.table(f"{ns}.dim_division"), countries=spark.table(f"{ns}.dim_country"),
    ).withColumn("source", F.lit("current"))


def restate_fact(spark: SparkSession, ns: str, run_date: date) -> None:
    """Rebuild the fact's window months from the stored stage and dimensions.

    Months of the legacy history keep their rows: the marts read those, not current ones.
    """
    lo, hi = window_months(run_date)
    legacy_end = last_legacy_month(spark, ns)
    if legacy_end and legacy_end >= lo:
        lo = next_month(legacy_end)
    if lo > hi:
        return
    st = scan_month_window(spark.table(f"{ns}.stage_sales"), "load_date", run_date).where(F.col("load_date") >= F.lit(lo))
    wh.replace_month_range(star_rows(spark, ns, st), f"{ns}.fact_sales", lo, hi, sort=["ship_month"])
    # cells that cleaned to NULL are kept for review instead of silently disappearing
    wh.replace_month_range(facts.quarantine_cells(st), f"{ns}.fact_quarantine", lo, hi)


def legacy_rows(spark: SparkSession, ns: str, legacy_fact: DataFrame, counterparties: DataFrame | None = None) -> DataFrame:
    """Fact rows of legacy sales, with the ids of the members that their names resolve to."""
    if counterparties is None:
        counterparties = known_counterparties(spark, ns)
    counterparties = counterparties.select("id", "name").distinct()  # a firm merged from members of one name matches once
    pairs = store(facts.stage_country_pairs(spark.table(f"{ns}.stage_sales")), "country-pairs")
    return facts.resolve_legacy(legacy_fact, counterparties, pairs, spark.table(f"{ns}.dim_country")).withColumn("source", F.lit("legacy"))


def backfill_history(spark: SparkSession, legacy: DataFrame, ns: str) -> DataFrame:
    """Replace 2015-01..2022-07 of the fact with resolved legacy rows (once, before or between daily runs).

    Rows of other months, or without a month, are rejected: they are returned, not stored.
    """
    lo, hi = date.fromisoformat(rules.LEGACY_FIRST_MONTH), date.fromisoformat(rules.LEGACY_LAST_MONTH)
    legacy_fact = facts.backfill_legacy_fact(legacy)
    known = F.coalesce(F.col("period").between(F.lit(lo), F.lit(hi)), F.lit(False))
    rows = legacy_fact.where(known)
    # a legacy row has many matches, so resolved rows are written once; each keeps its month, so the months follow from the source
    wh.replace_month(legacy_rows(spark, ns, rows), f"{ns}.fact_sales", sort=["ship_month"])
    wh.clear_months(spark, f"{ns}.fact_sales", lo, hi, keep={r[0] for r in rows.select("period").distinct().collect()})
    return legacy_fact.where(~known)


def fill_history(spark: SparkSession, extracts: DataFrame, legacy: DataFrame, ns: str, now: datetime, until: date = date.max) -> DataFrame:
    """Store the whole history: the current stage, all its dimension members, and both feeds as fact rows with ids.

    Months after ``until`` stay out of the fact.

    Filling again finds no new members and writes the same rows.  After later extracts
    brought new firms or countries, it resolves legacy rows that had no match before.
    Returns the legacy rows it rejects.
    """
    wh.replace_month(stage.stage_latest_extracts(extracts), f"{ns}.stage_sales", sort=["ship_month"])
    st = spark.table(f"{ns}.stage_sales")
    add_members(spark, ns, st, now)
    wh.replace_month(star_rows(spark, ns, st.where(F.col("load_date").between(F.lit(rules.CURRENT_FIRST_MONTH).cast("date"), F.lit(until)))),
                     f"{ns}.fact_sales", sort=["ship_month"])
    return backfill_history(spark, legacy, ns)


def stored_history(spark: SparkSession, ns: str) -> DataFrame:
    """Per feed and month of the stored fact: rows, units, and rows with each dimension id."""
    return spark.table(f"{ns}.fact_sales").groupBy("source", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("shipped_qty").alias("units"),
        *[F.count(f"{d}_key").alias(f"with_{d}") for d in ("counterparty", "country", "division")])


def load_star_history(spark: SparkSession, tables: dict[str, DataFrame], ns: str, root: str, now: datetime) -> DataFrame:
    """Create a warehouse with the whole sales history, publish its marts and log their fixed-year check.

    Returns what is stored per feed and month.
    """
    wh.create_layer_tables(spark, ns, root)
    rejected = fill_history(spark, tables["extracts"], tables["legacy"], ns, now)
    wh.save_table(rejected, f"{ns}.rejected_legacy", f"{root}/rejected_legacy", "Legacy rows outside the months of the legacy history")
    publish_marts(spark, ns, root, tables["catalogue"], tables["classifier"])
    wh.append_rows(checks.check_fixed_total(published_marts(spark, ns), now), f"{ns}.audit_checks")
    return stored_history(spark, ns)


def firm_names(st: DataFrame, known: DataFrame) -> DataFrame:
    """(id, name) of every member, by the newest name that any of its source ids has in the stage."""
    named = st.select("counterparty_id", "counterparty", "load_date").distinct().join(known.select(F.col("source_id").alias("counterparty_id"), "id"), "counterparty_id")
    names = dimensions.counterparty_members(named.withColumn("counterparty_id", F.col("id").cast("string")))
    return known.select("id").distinct().join(names.select(F.col("source_id").cast("bigint").alias("id"), "name"), "id", "left")


def merge_counterparty_members(spark: SparkSession, legacy: DataFrame, ns: str) -> DataFrame:
    """Merge stored counterparties that are one firm, and move their sales to the member that stays.

    Source ids that share a normalised name are one firm, and so are those merged before.
    The member with the smallest source id stays, under the firm's newest name.  Where each
    source id went is stored first, so later loads find the firm by any of its ids, and a
    merge that failed can be run again.  Only fact months with moved rows are written.
    Legacy rows are resolved anew: one that was stored once for each of several members of
    one name now counts once.  Returns, per firm, its members, rows and units before and after.
    """
    st = stage_members(spark.table(f"{ns}.stage_sales"))
    known = store(known_counterparties(spark, ns), "known-counterparties")
    clusters = counterparty_entity_resolution(st).select(F.col("counterparty_id").alias("source_id"), F.concat(F.lit("firm "), "cluster_id").alias("group"))
    groups = known.select("source_id", F.concat(F.lit("member "), "id").alias("group")).unionByName(clusters.join(known, "source_id", "left_semi"))
    firms = bipartite_components(groups, "source_id", "group")
    kept = known.select(F.col("source_id").alias("label"), F.col("member_id").alias("id"))
    merged = store(known.drop("id").join(firms, "source_id").join(kept, "label"), "merged-counterparties")
    names = store(firm_names(st, merged), "firm-names")

    def sales(suffix: str) -> DataFrame:
        per_member = spark.table(f"{ns}.fact_sales").groupBy(F.col("counterparty_key").alias("member_id")).agg(F.count(F.lit(1)).alias("n"), F.sum("shipped_qty").alias("units"))
        return store(per_member.join(merged, "member_id").groupBy("id").agg(F.sum("n").alias(f"rows{suffix}"), F.sum("units").alias(f"units{suffix}")), "firm-sales")

    before = sales("_before")
    wh.replace_rows(merged, f"{ns}.merged_counterparties")
    wh.replace_rows(spark.table(f"{ns}.dim_counterparty").drop("name").join(names, "id"), f"{ns}.dim_counterparty")
    moved = merged.where("member_id != id").select(F.col("member_id").alias("counterparty_key"), F.col("id").alias("firm_key"))
    fact = spark.table(f"{ns}.fact_sales")
    months = [r[0] for r in fact.join(moved, "counterparty_key", "left_semi").select("period").distinct().collect()]  # at most one per calendar month
    if months:
        rows = fact.where((F.col("source") == "current") & F.col("period").isin(months)).join(moved, "counterparty_key", "left")
        wh.replace_month(store(rows.withColumn("counterparty_key", F.coalesce("firm_key", "counterparty_key")), "moved-sales"), f"{ns}.fact_sales", sort=["ship_month"])
        backfill_history(spark, legacy, ns)
    members = merged.groupBy("id", F.col("label").alias("source_id")).agg(F.count(F.lit(1)).alias("members"))
    report = members.join(names, "id").join(before, "id", "left").join(sales(""), "id", "left")
    return report.fillna(0, ["rows_before", "rows"]).select("source_id", "name", "members", "rows_before", "units_before", "rows", "units")


def last_legacy_month(spark: SparkSession, ns: str) -> date | None:
    """Newest stored month that belongs to the legacy history."""
    return spark.table(f"{ns}.fact_sales").where("source = 'legacy'").agg(F.max("period")).first()[0]


def history_fact(spark: SparkSession, ns: str, counterparties: DataFrame | None = None) -> DataFrame:
    """The stored fact as the marts read it: legacy months up to the cut-over, current after, names through ids.

    ``counterparties`` (id, name) takes the place of the stored dimension's names.
    """
    f = spark.table(f"{ns}.fact_sales")
    f = f.where((F.col("source") == "legacy") | (F.col("period") >= F.lit(rules.CURRENT_FIRST_MONTH).cast("date")))
    return facts.denormalize_star(f, spark.table(f"{ns}.dim_counterparty") if counterparties is None else counterparties,
                                  spark.table(f"{ns}.dim_division"), spark.table(f"{ns}.dim_country"))


def publish_marts(spark: SparkSession, ns: str, root: str, catalogue: DataFrame, classifier: DataFrame) -> None:
    """Rebuild the sales and classified marts and publish described views over them."""
    fact = history_fact(spark, ns)
    wh.save_table(marts.sales_mart(fact), f"{ns}.mart_sales_data", f"{root}/mart_sales",
                  "Monthly kit units with last year and year-to-date")
    wh.publish_view(spark, f"{ns}.mart_sales", f"{ns}.mart_sales_data",
                    "Monthly kit units per division, counterparty, drawing, variant and direction")
    sales = spark.table(f"{ns}.mart_sales")
    classified = marts.classified_mart(sales, marts.catalogue_matches(fact.select("drawing"), catalogue),
                                       marts.classifier_lookup(catalogue, classifier))
    wh.save_table(classified, f"{ns}.mart_classified_data", f"{root}/mart_classified",
                  "Sales mart with catalogue product, class, market group and plant")
    wh.publish_view(spark, f"{ns}.mart_classified", f"{ns}.mart_classified_data",
                    "Sales mart rows enriched with product classification")


def published_marts(spark: SparkSession, ns: str) -> dict[str, DataFrame]:
    return {"sales_mart": spark.table(f"{ns}.mart_sales"), "classified_mart": spark.table(f"{ns}.mart_classified")}


def write_contracting(spark: SparkSession, ns: str, plans: DataFrame, run_date: date, close_month: bool = False) -> DataFrame:
    """Write partition M of the contracting mart; what a NULL direction would carry is returned, not written."""
    fact = history_fact(spark, ns)
    months = contracting.report_months_for_run(run_date, close_month)
    report = contracting.contracting_report(fact, plans, months)
    bad = report.where(F.col("manufacturer").isNull() | F.col("product_kind").isNull())
    if bad.limit(1).count():
        raise NotNullViolation("contracting rows with NULL key columns; stored month kept")
    month = contracting.report_month_date(run_date, close_month)
    wh.replace_month_range(report.select(*CONTRACTING_COLUMNS), f"{ns}.mart_contracting", month, month)
    return contracting.null_directions(fact, plans, months)


def write_contracting_history(spark: SparkSession, ns: str, plans: DataFrame, first: str, last: str) -> None:
    """Rebuild the contracting mart for every month of a range (each run as on its 20th), one partition each."""
    fact = history_fact(spark, ns)
    months = contracting.report_months_range(first, last)
    report = contracting.contracting_report(fact, plans, months)
    bad = report.where(F.col("manufacturer").isNull() | F.col("product_kind").isNull())
    if bad.limit(1).count():
        raise NotNullViolation("contracting rows with NULL key columns; stored months kept")
    wh.replace_month_range(report.select(*CONTRACTING_COLUMNS), f"{ns}.mart_contracting", min(months), max(months))


def audit(spark: SparkSession, ns: str, extracts: DataFrame, run_date: date, now: datetime) -> DataFrame:
    """Append the source-total and fixed-total checks of both marts to the audit log.

    The source totals are those of the extracts the run could fetch (taken before
    the end of the run day), the same data the marts were built from.
    """
    m = published_marts(spark, ns)
    fetched = extracts.where(F.col("extracted_at") < ntz(run_date + timedelta(days=1)))
    rows = checks.check_source_total(m, stage.stage_control_totals(fetched), run_date).unionByName(
        checks.check_fixed_total(m, now))
    wh.append_rows(rows, f"{ns}.audit_checks")
    return rows


def daily_run(spark: SparkSession, tables: dict[str, DataFrame], ns: str, root: str, run_date: date,
              now: datetime) -> DataFrame:
    """Run one scheduled day; returns the audit rows it logged.

    ``tables`` may hold the legacy workbook rows; a warehouse without history is then filled with
    the whole of it first, since legacy names resolve against all firms and countries of the stage.
    """
    wh.create_layer_tables(spark, ns, root)
    first = "legacy" in tables and last_legacy_month(spark, ns) is None
    if first:
        fill_history(spark, tables["extracts"], tables["legacy"], ns, now, until=run_date)
    stage_run(spark, tables["extracts"], ns, run_date, clear=first)  # a run for a past day sees no later extracts
    load_dimensions(spark, ns, run_date, now)
    restate_fact(spark, ns, run_date)
    publish_marts(spark, ns, root, tables["catalogue"], tables["classifier"])
    write_contracting(spark, ns, tables["plans"], run_date)
    return audit(spark, ns, tables["extracts"], run_date, now)


def land_responses(spark: SparkSession, responses: DataFrame, ns: str) -> None:
    """Land a batch of raw API responses: records replace their months, rejected requests are kept.

    A requested month whose batch holds no records keeps its stored stage rows.
    """
    records = api.parse_pages(responses).drop("request_id")
    wh.replace_month(records, f"{ns}.stage_sales", sort=["ship_month"])
    wh.append_rows(api.rejected_requests(responses), f"{ns}.rejected_requests")


def _legacy_lookups(st: DataFrame, members: DataFrame) -> DataFrame:
    """All that decides how legacy rows of a counterparty name resolve: its members, countries and their codes."""
    seen = st.select("counterparty", "country", "country_code").distinct()
    codes = seen.where("country is not null").select("country", "country_code").distinct()
    countries = facts.stage_country_pairs(seen).join(codes, "country", "left")
    text = lambda c: F.coalesce(c, F.lit("\0"))  # a missing value is a value of its own
    return members.where("name is not null").select(F.col("name").alias("counterparty"), F.lit("member").alias("what"), F.col("source_id").alias("value")).unionByName(
        countries.select("counterparty", F.lit("country").alias("what"), F.concat(text("country"), F.lit("\1"), text("country_code")).alias("value")))


def land_fetched_months(spark: SparkSession, responses: DataFrame, ns: str, now: datetime) -> list[date]:
    """Replace the stored stage months whose pages were all fetched; returns these months.

    A month is complete when all its pages have a usable response and it has records.  Each
    record is stored with the request and page that delivered it.  Other months stay as
    stored and are logged with the pages they lack.
    """
    pages = store(api.newest_pages(responses), "pages")
    months = store(api.fetched_months(pages), "fetched-months")
    complete = months.where("complete").select("period_start")
    wh.append_rows(months.where("not complete").withColumn("ts", ntz(now)), f"{ns}.held_months")
    records = api.parse_pages(pages.join(complete, "period_start", "left_semi")).join(pages.select("request_id", "page"), "request_id")
    wh.replace_month(records, f"{ns}.stage_sales", sort=["ship_month"])
    return [r[0] for r in complete.collect()]  # at most one per calendar month


def trace_units(spark: SparkSession, ns: str, months: list[date]) -> DataFrame:
    """Per sales mart key of the given fetched months, the requests that delivered its records, with their units.

    Every stored record of these months counts in one row; months that the legacy history covers have none.
    """
    st = spark.table(f"{ns}.stage_sales")
    names = store(dimensions.counterparty_members(st), "members")
    fetched = st.where(F.col("load_date").isin(months) & (F.col("load_date") >= F.lit(rules.CURRENT_FIRST_MONTH).cast("date")))
    fact = facts.build_sales_fact(fetched, names, carry=("request_id", "page", "extracted_at"))
    return fact.groupBy(F.col("period").alias("month"), *SALES_KEY, "request_id", "page", F.col("extracted_at").alias("requested_at")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("shipped_qty").alias("units"))


def publish_fetched_months(spark: SparkSession, responses: DataFrame, legacy: DataFrame, ns: str, now: datetime) -> DataFrame:
    """Carry fetched months from raw pages through the stored stage and fact; returns their sales mart rows.

    Months are published as ``land_fetched_months`` lands them.  Only these are written to
    the fact, and the legacy months in which a counterparty resolves differently now.  A
    firm's new name reaches all its months through its id.  Each published month's units
    are logged against those of its records.
    """
    st = stage_members(spark.table(f"{ns}.stage_sales"))
    before = store(_legacy_lookups(st, dimensions.counterparty_members(st)), "lookups")
    published = land_fetched_months(spark, responses, ns, now)

    fetched = spark.table(f"{ns}.stage_sales").where(F.col("load_date").isin(published))
    st = stage_members(spark.table(f"{ns}.stage_sales"))
    add_members(spark, ns, fetched, now)
    names = store(dimensions.counterparty_members(st), "members")
    known = store(known_counterparties(spark, ns), "known-counterparties")
    current = store(known.select("id", "source_id").join(names, "source_id", "left"), "current-names")
    firms = store(firm_names(st, known), "firm-names")
    wh.replace_month(star_rows(spark, ns, fetched.where(F.col("load_date") >= F.lit(rules.CURRENT_FIRST_MONTH).cast("date"))),
                     f"{ns}.fact_sales", sort=["ship_month"])

    lookups = before.unionByName(_legacy_lookups(st, names))
    changed = lookups.groupBy(*lookups.columns).count().where("count = 1").select("counterparty").distinct()
    legacy_fact = facts.backfill_legacy_fact(legacy).where(facts.in_month_range("period", rules.LEGACY_FIRST_MONTH, rules.LEGACY_LAST_MONTH))
    touched = [r[0] for r in legacy_fact.join(changed, "counterparty", "left_semi").select("period").distinct().collect()]
    if touched:
        wh.replace_month(legacy_rows(spark, ns, legacy_fact.where(F.col("period").isin(touched)), current), f"{ns}.fact_sales", sort=["ship_month"])

    if not published:
        return marts.sales_mart(history_fact(spark, ns, firms).where("false"))
    # a month's figures need its own year and the one before
    needed = F.col("period").between(F.lit(date(min(published).year - 1, 1, 1)), F.lit(max(published)))
    mart = store(marts.sales_mart(history_fact(spark, ns, firms).where(needed)).where(F.col("month").isin(published)), "published")
    source = facts.clean_stage(fetched).groupBy(F.col("period").alias("month")).agg(F.coalesce(F.sum("shipped_qty"), F.lit(0)).alias("source"))
    units = mart.groupBy("month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")).join(source, "month")
    wh.append_rows(units.select(
        F.lit("sales_mart").alias("table_name"), F.concat_ws("; ", "month", "units", "source").alias("check_name"), ntz(now).alias("ts"),
        (F.col("units") == F.col("source")).alias("check_result")), f"{ns}.audit_checks")
    return mart


def load_stage_up_to(extracts: DataFrame, root: str, as_of: datetime):
    """Apply every extract up to ``as_of`` to a stored stage, resuming where the last load stopped.

    The stored stage remembers the extract applied to each load month, so a load
    that stopped part-way and is started again neither skips nor reapplies an
    extract.  Returns the store; ``store.stage(spark)`` reads the stage.
    """
    from salesmart.streaming.extracts import StageUpsert, with_piece
    kept = StageUpsert(root)
    version = int((as_of - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    applied = kept.pieces(extracts.sparkSession).where(F.col("epoch") != version).groupBy("load_date").agg(F.max("extracted_at").alias("_applied"))
    newer = with_piece(extracts.where(F.col("extracted_at") <= ntz(as_of))).join(applied, "load_date", "left").where("_applied is null or extracted_at > _applied")
    kept.apply(newer.drop("_applied"), version)
    return kept


def catch_up(spark: SparkSession, tables: dict[str, DataFrame], ns: str, root: str, start: date, end: date,
             now: datetime) -> date | None:
    """Run the daily load for every day from ``start`` to ``end``, persisting progress after each day.

    The last completed day is stored with the warehouse, so a stopped catch-up
    resumes from the next day; rerunning a completed day changes nothing.  This is
    the operational path; ``plans.history.catch_up_fact`` computes the same fact
    months in one set-based job.  Returns the last completed day.
    """
    wh.create_layer_tables(spark, ns, root)
    progress = f"{root}/_catch_up_progress"
    done = spark.read.parquet(progress).agg(F.max("day")).first()[0] if path_exists(spark, progress) else None
    day = start if done is None else max(start, done + timedelta(days=1))
    while day <= end:
        stage_run(spark, tables["extracts"], ns, day)
        load_dimensions(spark, ns, day, now)
        restate_fact(spark, ns, day)
        spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(progress)
        done = day
        day += timedelta(days=1)
    return done
