"""Draws documents that look like a target corpus, by importance resampling of hashed word runs.

Runs of one to three words are counted in buckets, over all documents and over the target
texts.  A bucket's gain says how much more common it is in the target, and a document's
weight is the sum of its gains.  Adding Gumbel noise to the weights and keeping the highest
scores draws documents without replacement, with chances in proportion to their weights.

Ranks come from parallel sorting by regular sampling: each task stores its rows in order,
rows at regular distances in these runs give splitters, rows between two splitters are
brought together and merged, and the sizes of the parts before give exact ranks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.texts import byte_view
from salesmart.session import ship_package, store

BUCKETS = 10_000
RUN = 3  # words in the longest run
SAMPLES = 32  # taken from the sorted runs for each part
#: A-Z become a-z; every other ASCII character that is no digit or letter ends a word.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def text_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """The bucket of each run of up to RUN consecutive words of a text, and its number of words."""
    words = text.translate(WORD_BYTES).split()
    spaced, sums, found = [b" " + w for w in words], list(map(crc32, words)), []
    for length in range(1, RUN + 1):
        found += sums
        sums = list(map(crc32, spaced[length:], sums))  # a checksum goes on from that of the run without its last word
    return np.array(found, np.int64) % buckets, len(words)


def _texts(column: pa.Array) -> Iterator[bytes]:
    data, offsets = byte_view(column)
    return (data[a:b].tobytes() for a, b in zip(offsets, offsets[1:]))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; tasks add up their own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                total += np.bincount(text_buckets(text, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    ship_package(docs.sparkSession)
    counts = np.zeros(buckets, np.int64)
    for r in docs.select(docs["text"]).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed shares in target and corpus, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def score_documents(docs: DataFrame, target: DataFrame, seed: int = 42, keep: list[str] | None = None) -> DataFrame:
    """Each document's word runs, weight and score: (doc, n_words, n_features, weight, score).

    ``doc`` holds the columns ``keep`` (doc_id unless given) of ``docs``.  The noise of a
    score comes from a digest of seed and doc_id, so a draw can be repeated; a missing id
    counts as an empty one.  A NULL text counts as empty and weighs 0.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(column: pa.Array) -> pa.Array:
        found = [(n, len(b), int(gains[b].sum())) for b, n in map(text_buckets, _texts(column))]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["n_words", "n_features", "weight"])

    doc_id = F.coalesce(docs["doc_id"].cast("string"), F.lit(""))
    digest = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((digest + 0.5) / 4294967296.0)))
    scored = docs.select(F.struct(*[docs[c] for c in keep or ["doc_id"]]).alias("doc"), docs["doc_id"].alias("id"), noise.alias("noise"), weigh(docs["text"]).alias("w"))
    return scored.select("doc", "id", "w.*", (F.col("w.weight") + F.col("noise")).cast("bigint").alias("score"))


def rank_highest(rows: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Number the first ``share`` of rows by ascending ``keys`` (integers, not NULL) as ``rank`` 1, 2, 3...; others get NULL.

    Rows with equal keys are numbered in any order.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("tie", F.monotonically_increasing_id())  # splits runs of equal keys
    order = [*keys, "tie"]
    runs = store(rows.sortWithinPartitions(*order), "sorted-runs")  # each file is one sorted run
    total = runs.count()
    drawn = int(Decimal(str(share)) * total)
    distance = max(1, total // (SAMPLES * parts))
    at = F.col("_metadata.row_index") + F.pmod(F.xxhash64("_metadata.file_name"), F.lit(distance))  # runs start at different offsets
    samples = sorted(tuple(r) for r in runs.where(at % distance == 0).select(*order).collect())  # about SAMPLES for each part
    splitters = samples[SAMPLES::SAMPLES]

    @F.arrow_udf("int")
    def part_of(*columns: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, key) for key in zip(*(c.to_pylist() for c in columns))], pa.int32())

    parted = store(runs.withColumn("part", part_of(*order)), "parted")
    sizes = dict(parted.groupBy("part").count().collect())
    starts = dict(zip(range(len(splitters) + 1), accumulate((sizes.get(p, 0) for p in range(len(splitters) + 1)), initial=0)))
    last = max((p for p, start in starts.items() if start < drawn), default=-1)
    before = F.element_at(F.array(*[F.lit(starts[p]).cast("bigint") for p in range(last + 1)] or [F.lit(0).cast("bigint")]), F.col("part") + 1)
    rank = before + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = parted.where(F.col("part") <= last).withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(parted.where(F.col("part") > last).withColumn("rank", F.lit(None).cast("bigint"))).drop("part", "tie")


def draw_like(docs: DataFrame, target: DataFrame, share: float = 0.05, min_words: int = 20, seed: int = 42, keep: list[str] | None = None) -> DataFrame:
    """Every document with its score and, if drawn, its rank: (doc, n_words, n_features, weight, score, rank).

    Of the documents with ``min_words`` words at least, the ``share`` with the highest scores
    is drawn (rounded down), ties to the smaller doc_id.  ``target`` needs a text column.
    """
    scored = store(score_documents(docs, target, seed, keep), "scored")
    long = F.col("n_words") >= min_words
    ranked = rank_highest(scored.where(long).withColumns({"by_score": -F.col("score"), "by_id": F.coalesce(F.col("id").cast("bigint"), F.lit((1 << 63) - 1))}),
                          ["by_score", "by_id"], share)
    rest = scored.where(~long).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.drop("by_score", "by_id").unionByName(rest).drop("id")


def resample(docs: DataFrame, target: DataFrame, share: float = 0.05, min_words: int = 20, seed: int = 42) -> DataFrame:
    """The documents drawn by ``draw_like``, with all their columns."""
    return draw_like(docs, target, share, min_words, seed, docs.columns).where("rank is not null").select("doc.*")
