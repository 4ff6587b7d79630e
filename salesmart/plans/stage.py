"""Stage layer: the landed extracts as the source currently states them.

Each load month is extracted one or more times; the latest extract of a month is
the truth.  Selecting it needs only the newest extract time per month, which is a
tiny table (one row per calendar month), so it is broadcast and semi-joined to
the log without shuffling the log itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.cleanse import clean_integer, is_blank
from salesmart.functions.periods import month_slices, ntz, plan_checkpoint, report_month
from salesmart.schemas import SOURCE_FIELDS, STAGE_COLUMNS


def latest_extracts(extracts: DataFrame) -> DataFrame:
    """Newest extract time per load month (one row per month)."""
    return extracts.groupBy("load_date").agg(F.max("extracted_at").alias("extracted_at"))


def stage_latest_extracts(extracts: DataFrame) -> DataFrame:
    """Current stage: every row of each load month's latest extract, repeats kept.

    Order of arrival does not matter and applying an extract twice changes nothing,
    since only the greatest extract time of a month is kept.
    """
    latest = latest_extracts(extracts)
    # bounded by the number of load months, so broadcasting it is safe
    return extracts.join(F.broadcast(latest), ["load_date", "extracted_at"], "left_semi").select(*STAGE_COLUMNS)


def stage_as_of(extracts: DataFrame, as_of) -> DataFrame:
    """The stage a loader reaches having applied every extract up to ``as_of`` (inclusive)."""
    return stage_latest_extracts(extracts.where(F.col("extracted_at") <= ntz(as_of)))


def stage_before(extracts: DataFrame, cutoff) -> DataFrame:
    """The stage from extracts strictly before ``cutoff`` (e.g. the end of a run day)."""
    return stage_latest_extracts(extracts.where(F.col("extracted_at") < ntz(cutoff)))


def batch_control_totals(extracts: DataFrame) -> DataFrame:
    """Per extract batch (load_date, extracted_at): rows, shipped units from raw text, bad values.

    Units are read after deleting Unicode space separators as an optional minus and
    digits; NULL or blank counts 0, anything else counts 0 and is a bad value.
    """
    units = clean_integer("shipped_qty")
    bad = F.col("shipped_qty").isNotNull() & ~is_blank("shipped_qty") & units.isNull()
    return extracts.groupBy("load_date", "extracted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(units), F.lit(0)).cast("bigint").alias("units_total"),
        F.count(F.when(bad, 1)).alias("bad_values"),
    )


def stage_control_totals(extracts: DataFrame) -> DataFrame:
    """Control totals of every extract batch, flagging each month's latest batch."""
    totals = batch_control_totals(extracts)
    # one row per batch: a handful per month, so the per-month window is small
    newest = F.max("extracted_at").over(Window.partitionBy("load_date"))
    return totals.withColumn("is_latest", F.col("extracted_at") == newest).select(
        "load_date", "extracted_at", "rows", "units_total", "bad_values", "is_latest"
    )


def extract_versions(extracts: DataFrame) -> DataFrame:
    """Each extract batch with the one just before it in the same load month."""
    batches = extracts.select("load_date", "extracted_at").distinct()
    prev = F.lag("extracted_at").over(Window.partitionBy("load_date").orderBy("extracted_at"))
    return batches.withColumn("previous_extracted_at", prev)


def record_digest() -> F.Column:
    """SHA-256 of a record's 30 source fields; each goes in with its length, so no two records read alike."""
    field = lambda c: F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*[field(c) for c in SOURCE_FIELDS]), 256))


def extract_version_changes(extracts: DataFrame) -> DataFrame:
    """Records added, removed and kept by each re-extract against the extract before it.

    A record is the tuple of the 30 source fields (NULL equal to NULL), told apart by its
    digest, which is a small part of its size.  All copies of a month's record meet in one
    shuffle, where they are counted per extract, and each count is set against that of the
    extract before.
    """
    versions = extract_versions(extracts)
    # a few rows per load month
    nxt = versions.where(F.col("previous_extracted_at").isNotNull()).select(
        "load_date", F.col("previous_extracted_at").alias("extracted_at"), F.col("extracted_at").alias("next_extracted_at")
    )
    records = extracts.select("load_date", "extracted_at", record_digest().alias("record"))
    counts = records.repartition("load_date", "record").groupBy("load_date", "record", "extracted_at").agg(F.count(F.lit(1)).alias("n"))
    # each count stands for its own extract and, as the count before, for the next one
    sides = counts.join(F.broadcast(nxt), ["load_date", "extracted_at"], "left").select("load_date", "record", F.inline(F.array(
        F.struct("extracted_at", F.col("n").alias("b"), F.lit(0).cast("bigint").alias("a")),
        F.struct(F.col("next_extracted_at").alias("extracted_at"), F.lit(0).cast("bigint").alias("b"), F.col("n").alias("a")))))
    per_record = sides.where(F.col("extracted_at").isNotNull()).groupBy("load_date", "record", "extracted_at").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")
    )
    changes = per_record.groupBy("load_date", "extracted_at").agg(
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("removed"),
        F.sum(F.least(F.col("a"), F.col("b"))).alias("kept"),
    )
    with_prev = versions.where(F.col("previous_extracted_at").isNotNull())
    return changes.join(F.broadcast(with_prev), ["load_date", "extracted_at"]).select(
        "load_date", "extracted_at", "previous_extracted_at",
        F.col("added").cast("bigint").alias("added"),
        F.col("removed").cast("bigint").alias("removed"),
        F.col("kept").cast("bigint").alias("kept"),
    )


def stage_duplicate_rows(stage: DataFrame) -> DataFrame:
    """Stage rows repeated in all 32 columns, with their number of copies."""
    return (
        stage.groupBy(*STAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def extract_freshness(extracts: DataFrame) -> DataFrame:
    """Per load month: extracts, first and last extract, delay after month end, rows of the last."""
    per_batch = extracts.groupBy("load_date", "extracted_at").agg(F.count(F.lit(1)).alias("n"))
    return per_batch.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("extracts"),
        F.min("extracted_at").alias("first_extract"),
        F.max("extracted_at").alias("last_extract"),
        F.max_by("n", "extracted_at").alias("latest_rows"),
    ).select(
        "load_date", "extracts", "first_extract", "last_extract",
        F.datediff(F.to_date("last_extract"), F.last_day("load_date")).cast("int").alias("days_after_month_end"),
        F.col("latest_rows").cast("bigint").alias("latest_rows"),
    )


def run_dates(extracts: DataFrame) -> DataFrame:
    """Stand-in run dates: the calendar dates on which extracts ran."""
    return extracts.select(F.to_date("extracted_at").alias("run_date")).distinct()


def month_slices_for_runs(runs: DataFrame, n: int = 6) -> DataFrame:
    """The request windows of each run date: run month and the n-1 months before it."""
    return runs.select("run_date", F.inline(month_slices(F.col("run_date"), n))).withColumn(
        "csttp", F.lit("fact")
    )


def plan_checkpoints(runs: DataFrame) -> DataFrame:
    """Report month and plan checkpoint of each run date, normal and month-close."""
    d = F.col("run_date")
    return runs.select(
        d,
        report_month(d).alias("report_month"),
        plan_checkpoint(d).alias("plan_date"),
        report_month(d, close_month=True).alias("close_report_month"),
        plan_checkpoint(d, close_month=True).alias("close_plan_date"),
    )
