"""Token ids of a corpus in packed binary blocks that can be read from any block's start.

Documents are encoded in order and their ids written in segments of whole documents.  A
segment is one row: its documents' ids and lengths, the packed blocks, and where each
block starts.  A block holds up to 1024 token ids by patched frame of reference: the
smallest id is subtracted, the rest is packed at the bit width that fits nine tenths of
the ids, and the high bits of the others follow as exceptions.  Spark writes the rows, so
segments can lie in any store it reaches and a lost task leaves nothing behind.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.session import ship_package, store

BLOCK = 1024
SEGMENT = 1 << 18  # ids after which a segment ends with its document
FITS = 0.9  # share of a block's ids that its bit width fits
HEADER = struct.Struct("<IHHB")  # smallest id, ids, exceptions, bit width
CACHED_WORDS = 600_000
SEGMENT_COLUMNS = "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, block_starts array<int>, blocks binary"
#: A space with white space on both sides, or before it at the end: there, words are not encoded alone.
WIDE_GAP = re.compile(r" (?<=\s )(?=\s|\Z)")
MARKED = re.compile(r"(\w+)([.,;:!?$%&*#]+)")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to BLOCK ids."""
    low = int(ids.min())
    rest = ids - np.uint32(low)
    width = int(np.partition(rest, k := int(FITS * (len(rest) - 1)))[k]).bit_length()
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    at = np.flatnonzero(high)
    return HEADER.pack(low, len(ids), len(at), width) + np.packbits(bits).tobytes() + at.astype("<u2").tobytes() + high[at].astype("<u4").tobytes()


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at ``start``."""
    low, n, exceptions, width = HEADER.unpack_from(data, start)
    start += HEADER.size
    size = -(-n * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=n * width).reshape(n, width)
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :width] = bits
    ids = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
    at = np.frombuffer(data, "<u2", exceptions, start + size)
    ids[at] |= np.frombuffer(data, "<u4", exceptions, start + size + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(low)


def _byte_letters() -> dict[int, int]:
    """The letter by which byte-level vocabularies write each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class _Words(dict):
    """Ids of words that follow ``before`` (a space or nothing), encoded when first met.

    A byte-level tokenizer encodes a run of letters with the space before it, a run of
    marks, and a newline between words each by itself.
    """

    def __init__(self, tokenizer: Tokenizer, before: str):
        self.tokenizer, self.tokenize, self.before = tokenizer, tokenizer.model.tokenize, before

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            letters = (self.before + word).encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = array("I", [t.id for t in self.tokenize(letters)]).tobytes()
        elif (parts := MARKED.fullmatch(word)) and parts[1].isalpha():
            ids = self[parts[1]] + self.marks[parts[2]]
        elif (parts := word.partition("\n"))[2] and parts[0] and not parts[0][-1].isspace() and not parts[2][0].isspace():
            ids = self[parts[0]] + self.marks["\n"] + self.after_newline[parts[2]]
        else:
            ids = self.encode(self.before + word)
        self[word] = ids
        return ids


@cache
def _encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Encodes a text to its ids as little-endian 32-bit integers.

    Byte-level tokenizers split a text before each space and encode the parts alone, so
    the ids of a word are kept and used again.  Other tokenizers, and texts with wide
    gaps, are encoded whole.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    split = json.loads(tokenizer_json).get("pre_tokenizer") or {}
    alone = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and tokenizer.normalizer is None
    spaced, bare = _Words(tokenizer, " "), _Words(tokenizer, "")
    spaced.marks = spaced.after_newline = bare.marks = bare.after_newline = bare

    def encode(text: str) -> bytes:
        if not alone or WIDE_GAP.search(text):
            return bare.encode(text)
        for words in (spaced, bare):
            if len(words) > CACHED_WORDS:
                words.clear()
        first, *rest = text.split(" ")
        return bare[first] + b"".join(map(spaced.__getitem__, rest))

    return encode


def _segment(part: int, segment: int, doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0] + [len(b) for b in blocks[:-1]])
    row = {"part": part, "segment": segment, "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts], "n_ids": len(ids),
           "block_starts": starts.tolist(), "blocks": b"".join(blocks)}
    return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), (
        "lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("block_starts", pa.list_(pa.int32())), ("blocks", pa.binary())]))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, order: list[str | Column] | None = None, end_id: int = 0) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write their ids to ``path`` as segments.

    Documents follow each other in the order of the columns ``order`` (doc_id unless
    given).  Each ends with ``end_id``; a NULL or empty text has that id alone.  The
    tokenizer's file is read once on the driver and sent to the tasks.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        doc_ids, texts, size, segment = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(text_ids(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield _segment(part, segment, doc_ids, texts)
                    doc_ids, texts, size, segment = [], [], 0, segment + 1
        if texts:
            yield _segment(part, segment, doc_ids, texts)

    keys = [docs[c] if isinstance(c, str) else c for c in order or ["doc_id"]]
    ordered = docs.select("doc_id", "text", *[k.alias(f"_{i}") for i, k in enumerate(keys)]).orderBy(*[f"_{i}" for i in range(len(keys))])
    ordered.select("doc_id", "text").mapInArrow(encode, SEGMENT_COLUMNS).write.option("compression", "none").parquet(path)


def segment_ids(blocks: bytes, block_starts: list[int]) -> np.ndarray:
    """All ids of a segment."""
    return np.concatenate([unpack_block(blocks, s) for s in block_starts]) if len(block_starts) else np.zeros(0, np.uint32)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document: (doc_id, start, n_tokens, ids_crc32).

    start counts the ids of all documents before it; ids_crc32 is the checksum of its ids
    as little-endian 32-bit integers.  A document that was written twice comes back twice.
    """
    ship_package(spark)
    segments = spark.read.schema(SEGMENT_COLUMNS).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, segment, doc_ids, lengths, starts, blocks = (batch.column(i)[row].as_py() for i in range(6))
                ids, ends = segment_ids(blocks, starts).astype("<u4"), np.cumsum(lengths)
                first = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(first, ends)]
                n = len(doc_ids)
                yield pa.RecordBatch.from_arrays([pa.array([part] * n, pa.int32()), pa.array([segment] * n, pa.int32()), pa.array(doc_ids, pa.int64()),
                                                  pa.array(first, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                                                 ["part", "segment", "doc_id", "first", "n_tokens", "ids_crc32"])

    documents = segments.select("part", "segment", "doc_ids", "lengths", "block_starts", "blocks").mapInArrow(
        decode, "part int, segment int, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))  # a row for each task that wrote
    starts = store(segments.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("segment_start"))
                   .join(parts, "part"), "segment-starts")
    return documents.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("part_start") + F.col("segment_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
