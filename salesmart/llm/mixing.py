"""Order documents so that every stretch of the corpus mixes its sources at target weights.

Each source's documents are dealt into blocks with release times and due times from its
exact weight, and the block that is due first comes next.  To work out an order of
any length without going through its places, sources meet in a tournament: light ones pair up
first, and at each meeting two sides share the places of their common side.  With only two
sides, where the earliest due time puts the k-th block is a formula, so a document's place
follows from its own number and one step per meeting, whatever else is in the corpus.

Blocks are dealt in halves, which keeps every source within one block of its share at every
place until a source runs out; then the others go on in proportion.  No document is dropped
or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import store

BLOCK_DOCS = 8
UNIT_BITS = 30  # weights are whole numbers of 2 ** -30 of the corpus, so that places are exact


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight) with weights in proportion to the sources' document counts to ``power``.

    1 keeps the corpus as it is, 0 gives every source the same weight.
    """
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)).cast("double"), F.lit(power)).alias("weight"))


def meetings(sources: DataFrame) -> DataFrame:
    """(source, path) from ``sources`` (source, weight): the meetings of each source, its first one first.

    A meeting is struct(level, own, both, second): the weight of the source's side, of both
    sides, and 1 for the side that gives way at equal due times.  Sources lie side by side
    on a line, each as long as its weight and the heaviest first; halving the line again
    and again tells who meets whom.  A source without a positive weight gets the smallest one.
    """
    total = sources.select(F.sum(F.greatest("weight", F.lit(0.0)))).scalar()
    units = F.coalesce(F.round(F.try_divide("weight", total) * 2**UNIT_BITS).cast("long"), F.lit(1))
    line = Window.orderBy(F.desc("units"), "source")  # a row for each source
    placed = sources.select("source", F.greatest(units, F.lit(1)).alias("units")).select(
        "source", "units", (2 * F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("units")).alias("middle"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(UNIT_BITS + 3)))
    on_level = placed.select("source", "units", "middle", levels.alias("level")).withColumn("side", F.expr("shiftright(middle, level)"))
    sides = on_level.groupBy("level", "side").agg(F.sum("units").alias("own"))
    common = sides.groupBy((F.col("level") + 1).alias("level"), F.expr("shiftright(side, 1)").alias("side")).agg(F.sum("own").alias("both"))
    met = sides.withColumn("above", F.expr("shiftright(side, 1)")).join(
        common.select((F.col("level") - 1).alias("level"), F.col("side").alias("above"), "both"), ["level", "above"]).where("own < both")
    path = on_level.join(met, ["level", "side"], "left").groupBy("source").agg(
        F.collect_list(F.when(F.col("own").isNotNull(), F.struct("level", "own", "both", (F.col("side") % 2).alias("second")))).alias("path"))
    return path.select("source", F.sort_array("path").alias("path"))


def place_of(number: Column, path: Column) -> Column:
    """Place in the whole order of a source's block ``number``, from 0.

    A side with ``own`` of ``both`` units has its k-th block due at (k + 1/2) * both / own.
    ``own`` blocks fill ``both`` places, after which the order of the two sides repeats.
    """
    def among_both(k: Column, m: Column) -> Column:
        in_cycle = F.call_function("div", (2 * (k % m["own"]) + 1) * m["both"] - 1 + m["second"], 2 * m["own"])
        return F.call_function("div", k, m["own"]) * m["both"] + in_cycle

    return F.aggregate(path, number.cast("long"), among_both)


def mix_sources(docs: DataFrame, weights: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` with the place of each document's half block in the mixed order, ``mix_block``, and its place in it, ``mix_place``.

    ``docs`` needs doc_id and source; columns of the new names are replaced.  A NULL source
    is a source of its own.  ``weights`` is (source, weight).  Places of a source that has
    run out stay empty.  Within a source documents come in the order of a hash of their
    id.  They are numbered in hash buckets, each bucket starting after the ones before it,
    so a source with most of the corpus is spread over many tasks.
    """
    buckets = max(32, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)
    half = max(1, block_docs // 2)
    draw = F.xxhash64(F.col("doc.doc_id"))
    dealt = docs.drop("mix_block", "mix_place").select(F.struct("*").alias("doc")).select(
        "doc", F.col("doc.source").alias("source"), F.pmod(draw, F.lit(buckets)).alias("bucket"))
    counts = store(dealt.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n")), "mix-counts")
    wanted = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
    sources = counts.select("source").distinct()
    paths = meetings(sources.join(wanted, sources.source.eqNullSafe(wanted.of), "left").select("source", "weight"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("source").alias("of"), F.col("bucket").alias("part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    starts = store(starts.join(paths, starts.of.eqNullSafe(paths.source)).drop("source"), "mix-starts")

    within = F.row_number().over(Window.partitionBy("source", "bucket").orderBy(draw, "doc.doc_id")) - 1
    numbered = dealt.withColumn("within", within)
    numbered = numbered.join(starts, numbered.source.eqNullSafe(starts.of) & (numbered.bucket == starts.part))
    number = F.col("start") + F.col("within")
    return numbered.select("doc.*", place_of(F.floor(number / half), F.col("path")).alias("mix_block"), (number % half).alias("mix_place"))


def in_mixed_order(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The rows of ``docs``, all of them with their own columns, sorted into the mixed order."""
    placed = mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source"), weights)
    return placed.orderBy("mix_block", "mix_place").select("row.*")
