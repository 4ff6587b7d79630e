"""Byte-pair encoding of text columns into token ids, and back.

A text is split into words as its tokenizer splits it.  The letters of a word form a
doubly linked list, and a priority queue holds the pairs of neighbours that may merge, by
the rank of their merge.  The pair of lowest rank merges first; entries whose neighbours
have changed since are skipped.  Words that were merged once are kept and used again.
Decoding strings the vocabulary's byte strings together.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.token_store import BYTE_LETTERS, WIDE_GAP
from salesmart.session import ship_package

CACHED_WORDS = 100_000
CACHED_LENGTH = 200  # letters; longer words are merged anew each time
#: A space where a text can be cut without changing how either side is split into words.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level tokenizers split texts into words, for texts of the code points before LATIN_END; others are left to the tokenizer.
LATIN_END, LETTERS, DIGITS, SPACES = "\u0250", "A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
LETTER_BYTES = {chr(BYTE_LETTERS.get(b, b)): bytes([b]) for b in range(256)}


def merge_symbols(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge neighbours in order of rank, the leftmost first, until no pair can merge.

    ``ranks`` maps a pair of symbols to the rank of its merge, ``merged`` a rank to the new symbol.
    """
    n, rank_of = len(symbols), ranks.get
    queue = [rank << 32 | k for k, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
    heapq.heapify(queue)
    symbols, before, after = [*symbols, -1], list(range(-1, n)), list(range(1, n + 2))
    while queue:
        first = heapq.heappop(queue)
        rank, k = first >> 32, first & 0xFFFFFFFF
        other = after[k]
        if rank_of((symbols[k], symbols[other])) != rank:
            continue  # one of the two has merged since
        symbols[k], symbols[other] = new, _ = merged[rank], -1
        after[k] = right = after[other]
        before[right] = k
        if (rank := rank_of((new, symbols[right]))) is not None:
            heapq.heappush(queue, rank << 32 | k)
        if k and (rank := rank_of((symbols[left := before[k]], new))) is not None:
            heapq.heappush(queue, rank << 32 | left)
    return [s for s in symbols if s >= 0]


def packed(ids: list[int]) -> bytes:
    """Token ids as 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Kept(dict):
    """Answers of a function of a text, kept for texts that are not long.

    When there are too many, those used since the last time stay and the others go.
    """

    def __init__(self, find: Callable[[str], bytes]):
        self.find, self.older = find, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.find(text)
        if len(text) <= CACHED_LENGTH:
            self[text] = found
        return found

    def make_room(self) -> None:
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()


class Coder:
    """Encodes and decodes texts by the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        file = json.loads(tokenizer_json)
        model, split, added = file["model"], file.get("pre_tokenizer") or {}, file.get("added_tokens") or []
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or file.get("normalizer") \
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added) or any(
                    model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.ids = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        pairs = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.ranks, self.merged = {p[:2]: rank for rank, p in enumerate(pairs)}, [p[2] for p in pairs]
        self.letters = [self.ids[chr(BYTE_LETTERS.get(b, b))] for b in range(256)]
        self.pre_tokenize = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.added = {t["content"]: packed([t["id"]]) for t in added}
        self.apart = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.strings = {i: b"".join(map(LETTER_BYTES.__getitem__, s)) for s, i in self.ids.items()} | {t["id"]: t["content"].encode() for t in added}
        self.words = _Kept(lambda word: packed(merge_symbols([self.letters[b] for b in word.encode()], self.ranks, self.merged)))
        self.first = _Kept(lambda part: b"".join(map(self.words.__getitem__, self.split(part))))
        self.spaced = _Kept(lambda part: b"".join(map(self.words.__getitem__, self.split(" " + part))))

    def split(self, text: str) -> list[str]:
        """The words of a text, each with the space before it."""
        if max(text) < LATIN_END:
            return LATIN_WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.pre_tokenize(text)]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers; the strings of added tokens become those tokens."""
        for words in (self.words, self.first, self.spaced):
            words.make_room()
        out = []
        for k, part in enumerate(self.apart.split(text) if self.apart else [text]):
            if k % 2:
                out.append(self.added[part])
                continue
            first, *rest = CUT.split(part) if WIDE_GAP.search(part) else part.split(" ")
            if first:
                out.append(self.first[first])
            out += map(self.spaced.__getitem__, rest)
        return b"".join(out)

    def decode(self, ids) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@cache
def _coder(tokenizer_json: str) -> Coder:
    return Coder(tokenizer_json)  # once per Python worker


def _shared(spark: SparkSession, tokenizer_file: str):
    """A tokenizer's file, read on the driver and sent to each executor once."""
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_column(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Token ids of each text (array of int), as the tokenizer gives them without added end marks.

    A NULL or empty text has no ids.  Texts are encoded whole, whatever their length.
    """
    shared = _shared(spark, tokenizer_file)

    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(shared.value)
        parts = [coder.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, parts)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))

    # declared not deterministic, so that Spark never encodes a text again for each use of its ids
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decode_column(spark: SparkSession, ids: Column, tokenizer_file: str) -> Column:
    """The text of each array of token ids, special tokens included; NULL for a NULL array."""
    shared = _shared(spark, tokenizer_file)

    def decode(column: pa.Array) -> pa.Array:
        coder = _coder(shared.value)
        return pa.array([None if row.values is None else coder.decode(row.values.to_numpy(zero_copy_only=False).tolist()) for row in column], pa.string())

    return F.arrow_udf(decode, "string")(ids)
