"""Near-duplicate documents by SimHash, found through a Golay code.

The 64-bit fingerprint of a text is cut into three segments of 22, 21 and 21 bits.  The
binary Golay code maps a segment to the one or six codewords within four bits of it, so
two segments that differ in one bit always share a codeword.  When two fingerprints
differ in two bits at most, some segment is equal and the one after it differs in one
bit at most (the segments form a ring).  Each fingerprint therefore gets about sixteen
keys, made of one whole segment and a codeword of the next; fingerprints that share a
key are compared bit by bit.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import byte_view
from salesmart.operators.graph import connected_components
from salesmart.session import ship_package, store

GENERATOR = 0b101011100011  # of the (23, 12) binary Golay code
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # lowest bit and width of each segment
MAX_BITS = 2  # what three segments and this code guarantee to find
CROWDED = 65  # fingerprints under one key from which their neighbours are cheaper to list than their pairs


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial; zero for codewords."""
    word = word.copy()
    for bit in range(22, 10, -1):
        word ^= ((word >> bit) & 1) * (GENERATOR << (bit - 11))
    return word


@cache
def _near_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the error patterns of up to four bits that explain it: a padded table and its row lengths."""
    errors = np.array([sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(23), k)], np.int64)
    rest = _remainder(errors)
    lengths = np.bincount(rest, minlength=2048)
    order = np.argsort(rest, kind="stable")
    table = np.zeros((2048, lengths.max()), np.int64)
    table[np.arange(lengths.max()) < lengths[:, None]] = errors[order]
    return table, lengths


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The join keys of each fingerprint: all keys in one array, and how many each has."""
    table, lengths = _near_errors()
    bits = fingerprints.astype(np.int64).view(np.uint64)
    parts = [((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    keys, used = [], []
    for i, whole in enumerate(parts):
        near = parts[(i + 1) % 3]
        rest = _remainder(near)
        codewords = (near[:, None] ^ table[rest]) >> 11
        keys.append((i << 36) | (whole[:, None] << 12) | codewords)
        used.append(np.arange(table.shape[1]) < lengths[rest][:, None])
    used = np.hstack(used)
    return np.hstack(keys)[used], used.sum(1)


def _simhash(texts: pa.Array, words: int) -> np.ndarray:
    data, offsets = byte_view(texts)
    out = np.zeros(len(texts), np.uint64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        tokens = data[start:end].tobytes().lower().split()
        if not tokens:
            continue
        shingles = zip(*(tokens[k:] for k in range(words))) if len(tokens) >= words else [tokens]
        hashes = np.array([digest(join(s), 42) for s in shingles], np.uint64)
        ones = np.zeros(64, np.int64)
        for part in range(0, len(hashes), 4096):
            ones += np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        out[i] = np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0]
    return out.view(np.int64)


def simhash(text: str | Column = "text", words: int = 3) -> Column:
    """64-bit SimHash (as a signed long) of a text's word shingles, repeats included.

    A-Z count as a-z, words are separated by ASCII white space, and each shingle is
    hashed with XXH64 (seed 42).  A text of fewer words is one shingle; a text without
    words has fingerprint zero.
    """
    return F.arrow_udf(lambda column: pa.array(_simhash(column, words)), "long")(text)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that join distinct fingerprints (column ``fp``) at most ``max_bits`` bits apart: (a, b).

    Each pair that close is linked, directly or through fingerprints that are themselves
    that close.  Under a key with up to ``CROWDED`` fingerprints, pairs are compared.
    Where more share a key, comparing pairs would grow with the square of their number;
    there each fingerprint is listed under itself and its 64 one-bit neighbours instead.
    All that meet under one of these are within two bits of each other, and hang on the
    smallest.  Where only one bit may differ, they hang on the value they meet under, if
    that is a fingerprint itself.  Both ways find every pair.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"three segments find fingerprints up to {MAX_BITS} bits apart, not {max_bits}")

    @F.arrow_udf("array<long>")
    def keys_of(fp: pa.Array) -> pa.Array:
        keys, counts = golay_keys(fp.to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(keys))

    apart = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= max_bits
    keys = store(fingerprints.select("fp", F.explode(keys_of("fp")).alias("key")), "golay-keys")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = store(keys.join(shared, "key"), "golay-members")
    few = members.where(F.col("n") <= CROWDED).select("key", "fp")
    pairs = few.join(few.withColumnRenamed("fp", "other"), "key").where((F.col("fp") > F.col("other")) & apart(F.col("fp"), F.col("other")))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)]) if max_bits \
        else F.array(F.lit(0).cast("long"))
    around = members.where(F.col("n") > CROWDED).select("fp").distinct().select("fp", F.explode(flips).alias("flip"))
    hub = F.min("fp") if max_bits == 2 else F.min(F.when(F.col("flip") == 0, F.col("fp")))  # NULL where the centre is no fingerprint
    met = around.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("centre")).agg(hub.alias("a"), F.collect_list("fp").alias("all"))
    stars = met.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a != b")
    return pairs.select(F.col("other").alias("a"), F.col("fp").alias("b")).union(stars).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint of each document and the group it belongs to: (doc_id, fingerprint, component_id).

    ``docs`` needs doc_id and text; other columns are ignored.  Documents are linked when
    their fingerprints differ in ``max_bits`` bits at most, and component_id is the
    smallest doc_id that links reach.  Texts without words (NULL, empty, white space)
    have fingerprint zero and are linked like others.  Repeated rows come back repeated.
    """
    ship_package(docs.sparkSession)
    prints = store(docs.select("doc_id", simhash(docs["text"], words).alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    found = connected_components(fingerprint_links(distinct.select("fp"), max_bits), "a", "b")
    grouped = store(distinct.join(found, distinct.fp == found.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("group")), "groups")
    firsts = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = store(grouped.join(firsts, "group").select("fp", "component_id"), "labels")
    return prints.join(labels, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each group stays, of the smallest doc_id.

    Rows are told apart by a key of their own, so repeated ids and NULL ones, which come last, are no exception.
    """
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row").alias("doc_id"), "text")
    copies = near_duplicates(keyed, words, max_bits).where("doc_id._row != component_id._row").select("doc_id._row")
    return rows.join(store(copies, "copies"), "_row", "left_anti").select(docs.columns)
