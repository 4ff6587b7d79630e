"""Daily restatement and its replays over a range of run dates.

A daily run on day D sees, for each load month, the newest extract taken before
the end of D, and restates the run month and the five before it.  Replaying
hundreds of days one job at a time would rescan the log per day, so the replays
here are computed in one job from *visibility intervals*: every extract batch
(load month, extract time) is visible to the run days between its own extract
date and the next batch's.  Intervals are one row per batch, a table bounded by
the number of extracts, and everything else is an equi-join on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.periods import month_start
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.plans.dimensions import counterparty_members
from salesmart.functions.classify import sales_direction
from salesmart.plans.facts import build_sales_fact, clean_stage
from salesmart.plans.stage import stage_before
from salesmart.schemas import FACT_COLUMNS
from salesmart.rules import RESTATE_BACK_MONTHS
from salesmart.session import store

CATCH_UP_COLUMNS = ["period", "counterparty_source_id", "counterparty", "drawing", "variant", "division",
                    "direction", "contract_month", "ship_month", "shipped_qty", "revenue"]


def _date(v):
    return F.lit(v).cast("date")


def restate_window(run_date, back: int = RESTATE_BACK_MONTHS):
    """First and last load month restated by a run."""
    last = month_start(_date(run_date))
    return F.add_months(last, -back), last


def restate_fact_window(extracts: DataFrame, run_date, back: int = RESTATE_BACK_MONTHS) -> DataFrame:
    """The fact rows one daily run writes: its window months from the stage it could see.

    Names come from the whole stage as of the run; months outside the window are
    not produced (the store keeps them frozen).
    """
    stage = stage_before(extracts, F.date_add(_date(run_date), 1))
    lo, hi = restate_window(run_date, back)
    window_stage = stage.where(F.col("load_date").between(lo, hi))
    return build_sales_fact(window_stage, counterparty_members(stage)).select(*FACT_COLUMNS)


def batch_intervals(extracts: DataFrame) -> DataFrame:
    """Each extract batch with the next batch of its load month (one row per batch)."""
    batches = extracts.select("load_date", "extracted_at").distinct()
    nxt = F.lead("extracted_at").over(Window.partitionBy("load_date").orderBy("extracted_at"))
    return batches.withColumn("next_extracted_at", nxt)


def catch_up_fact(extracts: DataFrame, start, end, back: int = RESTATE_BACK_MONTHS) -> DataFrame:
    """The fact after daily runs from ``start`` to ``end``, each restating its window.

    Load month M is last restated by the run on min(end, last day of M + back
    months); its rows are that run's view of M, with names from that run's stage.
    A cutoff is the moment after that run day; batch b of month N is the one
    visible at cutoff c when b's extract date < c <= the next batch's date.
    """
    start_d, end_d = _date(start), _date(end)
    iv = batch_intervals(extracts)
    last_run = F.least(end_d, F.last_day(F.add_months("load_date", back)))
    months = iv.select("load_date").distinct().where(
        (F.col("load_date") <= end_d) & (F.last_day(F.add_months("load_date", back)) >= start_d)
    ).select("load_date", F.date_add(last_run, 1).alias("cutoff"))
    # cutoff days on which each batch is the visible one, clamped to the replay range
    first_cut = F.greatest(F.date_add(F.to_date("extracted_at"), 1), F.date_add(start_d, 1))
    last_cut = F.least(F.coalesce(F.to_date("next_extracted_at"), F.date_add(end_d, 1)), F.date_add(end_d, 1))
    cutoffs = months.select("cutoff").distinct()
    visible = (
        iv.where(first_cut <= last_cut)
        .select("load_date", "extracted_at", F.explode(F.sequence(first_cut, last_cut)).alias("cutoff"))
        # only cutoffs some month needs: at most one per load month
        .join(F.broadcast(cutoffs), "cutoff", "left_semi")
    )
    # the batch each restated month is taken from
    month_batch = months.join(visible, ["load_date", "cutoff"])
    # names as each needed cutoff's stage states them: latest load month, then smallest name
    usable = F.col("counterparty_id").isNotNull() & (F.trim(F.col("counterparty_id")) != "")
    batch_names = extracts.where(usable & F.col("counterparty").isNotNull()).groupBy(
        "load_date", "extracted_at", "counterparty_id").agg(F.min("counterparty").alias("name"))
    # visible and month_batch are bounded by extract batches x replay days, never by row volume
    names = batch_names.join(F.broadcast(visible), ["load_date", "extracted_at"]).groupBy(
        "cutoff", "counterparty_id").agg(F.max_by("name", "load_date").alias("_name"))
    rows = extracts.join(F.broadcast(month_batch), ["load_date", "extracted_at"])
    typed = clean_stage(rows).drop("counterparty")
    run_names = names.select("cutoff", F.col("counterparty_id").alias("counterparty_source_id"),
                             F.col("_name").alias("counterparty"))
    fact = typed.join(run_names, ["cutoff", "counterparty_source_id"], "left").withColumn(
        "direction", sales_direction("counterparty", "country", "country_code"))
    return fact.select(*CATCH_UP_COLUMNS)


def visible_runs(extracts: DataFrame, start, end, back: int = RESTATE_BACK_MONTHS) -> DataFrame:
    """The days ``lo`` to ``hi`` on which runs from ``start`` to ``end`` see each extract batch: one row per batch.

    Run D sees, for load months from D's month minus ``back`` to D's month, the batch
    current at the end of D.
    """
    start_d, end_d = _date(start), _date(end)
    lo = F.greatest(F.to_date("extracted_at"), F.col("load_date"), start_d)
    hi = F.least(
        F.coalesce(F.date_sub(F.to_date("next_extracted_at"), 1), end_d),
        F.last_day(F.add_months("load_date", back)),
        end_d,
    )
    return batch_intervals(extracts).select("load_date", "extracted_at", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))


def _inserted_members(per_batch: DataFrame, runs: DataFrame) -> DataFrame:
    """Counterparties (source_id, name, first_run) inserted by the first run that saw their id, named by what that run saw."""
    seen = per_batch.join(F.broadcast(runs), ["load_date", "extracted_at"])  # one row per extract batch
    first = seen.groupBy("counterparty_id").agg(F.min("lo").alias("first_run"))
    at_first = seen.join(first, "counterparty_id").where(
        (F.col("lo") <= F.col("first_run")) & (F.col("first_run") <= F.col("hi")) & F.col("name").isNotNull())
    named = at_first.groupBy("counterparty_id").agg(F.max_by("name", "load_date").alias("name"))
    return first.join(named, "counterparty_id", "left").select(F.col("counterparty_id").alias("source_id"), "name", "first_run")


def _usable(extracts: DataFrame) -> DataFrame:
    return extracts.where(F.col("counterparty_id").isNotNull() & (F.trim(F.col("counterparty_id")) != ""))


def replay_dim_counterparty(extracts: DataFrame, start, end, back: int = RESTATE_BACK_MONTHS) -> DataFrame:
    """The counterparty dimension after insert-only daily loads from ``start`` to ``end``.

    A member's first run is the earliest run that sees its id; its name follows the naming
    rule over that run's visible rows and is never changed afterwards.
    """
    per_batch = _usable(extracts).groupBy("load_date", "extracted_at", "counterparty_id").agg(F.min("counterparty").alias("name"))
    members = _inserted_members(per_batch, visible_runs(extracts, start, end, back))
    return assign_surrogate_keys(members, ["first_run", "source_id"]).select("source_id", "name", "first_run", "id")


def dimension_history(extracts: DataFrame, start, end, back: int = RESTATE_BACK_MONTHS) -> DataFrame:
    """Members of all three dimensions after the daily loads, with the run that inserted them and names seen later.

    A later name is one that some run saw for a counterparty's id but the run that inserted
    it did not; it has a row of its own, so that stored names that went out of date are
    found.  Divisions and countries are known by their text alone, so another text is
    another member.
    """
    runs = visible_runs(extracts, start, end, back)
    seen = store(_usable(extracts).groupBy("load_date", "extracted_at", "counterparty_id", F.col("counterparty").alias("name")).agg(F.lit(1).alias("_")), "names-seen")
    members = _inserted_members(seen.groupBy("load_date", "extracted_at", "counterparty_id").agg(F.min("name").alias("name")), runs)
    days = seen.where("name is not null").join(F.broadcast(runs), ["load_date", "extracted_at"])
    names = days.groupBy(F.col("counterparty_id").alias("source_id"), F.col("name").alias("later_name")).agg(F.min("lo").alias("later_run"))
    # the inserting run is the first that saw the id: a name that it saw was first seen then
    later = members.select("source_id", "first_run").join(names, "source_id").where("later_run > first_run").drop("first_run")
    counterparties = members.join(later, "source_id", "left").select(
        F.lit("counterparty").alias("dimension"), F.col("source_id").alias("code"), "name", "first_run", "later_name", "later_run")

    def by_text(dimension: str, rows: DataFrame, code, name: str) -> DataFrame:
        pairs = rows.groupBy("load_date", "extracted_at", code.alias("code"), F.col(name).alias("name")).agg(F.lit(1).alias("_"))
        firsts = pairs.join(F.broadcast(runs), ["load_date", "extracted_at"]).groupBy("code", "name").agg(F.min("lo").alias("first_run"))
        return firsts.select(F.lit(dimension).alias("dimension"), "code", "name", "first_run",
                             F.lit(None).cast("string").alias("later_name"), F.lit(None).cast("date").alias("later_run"))

    divisions = by_text("division", extracts.where("division != ''"), F.lit(None).cast("string"), "division")
    countries = by_text("country", extracts.where("country is not null or country_code is not null"), F.col("country_code"), "country")
    return counterparties.unionByName(divisions).unionByName(countries)
