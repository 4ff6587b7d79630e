"""Spelling variants: ties each word to the far more frequent word one letter away from it.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
Such words share their first or their last few letters, so they are dealt into groups by
either.  Within a group, words are numbered by frequency, and an index holds one bitset
per (position, letter): the words with that letter there.  Reading a word letter by letter
narrows a bitset of words that agree so far and three bitsets of words with one error so
far, at positions shifted by that error; each step handles all words of the group at once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import ship_package, store

MIN_LETTERS, MIN_COUNT, DOMINANCE = 6, 5, 5
HELD_WORDS = 500_000  # distinct words a task counts before it passes them on
GROUP_WORDS = 20_000  # words that one index holds; larger groups are compared in parts
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts (column text) with their number of occurrences: (word, n).

    A word is a run of Latin letters (A-Z, a-z, U+00C0 to U+00FF), with A-Z as a-z; shorter
    and rarer words are left out.  Tasks add up their own words before they are shuffled.
    """
    letters = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(letters.findall((text.as_py() or "").encode().translate(LOWER).decode()))
                if len(seen) > HELD_WORDS:
                    yield flush()
                    seen.clear()
        yield flush()

    counted = docs.select(docs["text"]).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """Bitsets over a list of words, per (position, letter) and per length; bit k stands for word k."""

    def __init__(self, words: list[str]):
        self.at, self.length, self.every = defaultdict(int), defaultdict(int), (1 << len(words)) - 1
        for k, word in enumerate(words):
            bit = 1 << k
            self.length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def near(self, word: str, other_start: int = 0) -> int:
        """Words exactly one insertion, deletion or replacement away from ``word``, as a bitset.

        ``other_start`` leaves out words whose first so many letters are those of ``word``.
        """
        at, same = self.at.get, self.every  # no error so far
        replaced = longer = shorter = 0  # one error so far; words are read at, after or before the same position
        started = 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            replaced = replaced & here | same
            longer = (longer | same) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | same
            same &= here
            if i + 1 == other_start:
                started = same
        size = len(word)
        found = replaced & self.length.get(size, 0) | (longer | same) & self.length.get(size + 1, 0) | shorter & self.length.get(size - 1, 0)
        return found & ~(same & self.length.get(size, 0)) & ~started


def _compare(rows: list[tuple[str, int, bool, bool]], other_start: int) -> Iterator[tuple]:
    """For the asking words of a group (word, n, asks, held): number of near held words, and the most frequent."""
    rows.sort(key=lambda r: (-r[1], r[0]))
    held = [r for r in rows if r[3]]
    index = PositionIndex([r[0] for r in held])
    for word, _, asks, _ in rows:
        if asks and (near := index.near(word, other_start)):
            best = held[(near & -near).bit_length() - 1]  # the lowest bit: words are numbered by frequency
            yield word, near.bit_count(), best[0], best[1]


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Each distinct word (word, n) with its number of near words and the most frequent one: n_near, near, near_n.

    Of near words that are equally frequent, the first in code-point order counts.  A group
    with more than ``GROUP_WORDS`` words is split, and every two parts are compared.
    """
    spark, affix, limit = words.sparkSession, min_letters // 2, GROUP_WORDS
    ship_package(spark)
    words = store(words.select("word", "n"), "words")
    ends = F.array(F.struct(F.lit(True).alias("start"), F.substring("word", 1, affix).alias("letters")),
                   F.struct(F.lit(False).alias("start"), F.expr(f"right(word, {affix})").alias("letters")))
    keyed = words.select("word", "n", F.explode(ends).alias("key"))
    sizes = store(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")), "group-sizes")
    large = sizes.where(F.col("size") > limit).select("key", F.ceil(F.col("size") / limit).cast("int").alias("parts"))
    keyed = keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    asks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
        own.alias("asking"), p.alias("held_by"), F.lit(True).alias("asks"), (p == own).alias("held")))
    holds = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != own), lambda p: F.struct(
        p.alias("asking"), own.alias("held_by"), F.lit(False).alias("asks"), F.lit(True).alias("held")))
    dealt = keyed.select("word", "n", "key.*", F.inline(F.concat(asks, holds)))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(total / limit))
    group = ["start", "letters", "asking", "held_by"]

    def compare(table: pa.Table) -> pa.Table:
        groups = defaultdict(list)
        for row in zip(*(table.column(c).to_pylist() for c in (*group, "word", "n", "asks", "held"))):
            groups[row[:4]].append(row[4:])
        # words that share both ends meet twice; they count where they share the start
        found = [r for key, rows in groups.items() for r in _compare(rows, 0 if key[0] else affix)]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n_near", "near", "near_n"])

    found = dealt.withColumn("bucket", F.pmod(F.xxhash64(*group), F.lit(buckets))).groupBy("bucket").applyInArrow(
        compare, "word string, n_near bigint, near string, near_n bigint")
    best = F.struct((-F.col("near_n")).alias("order"), "near")
    none = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    rows = none.unionByName(found.withColumn("n", F.lit(None).cast("bigint")))
    merged = rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(F.when(F.col("near").isNotNull(), best)).alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, dominance: int = DOMINANCE) -> DataFrame:
    """Groups distinct words (word, n) by spelling: (word, form, root, n, n_near, form_n).

    A word's form is its most frequent near word, if that is at least ``dominance`` times as
    frequent as the word; otherwise NULL.  Its root is reached by following forms to the
    last, and is the word itself where there is none.  Words have ``min_letters`` at least.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variants")
    found = near_words(words, min_letters)
    usual = F.col("near_n") >= dominance * F.col("n")
    found = store(found.select("word", F.when(usual, F.col("near")).alias("form"), "n", "n_near", F.when(usual, F.col("near_n")).alias("form_n")), "near-words")
    most = found.agg(F.max("form_n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # counts grow by `dominance` with each form, which bounds a chain; each join doubles the part of it that is followed
    for _ in range(ceil(log(max(2, log(max(most, 2), dominance) + 1), 2))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
