"""Benchmark passages in documents, exact or edited, by embedding edit distance into Hamming distance.

A random walk reads a text from some word on: at each step it notes the byte under it and
moves on or stays, as a random table says for that step and byte.  Two passages that
differ by few edits leave walks that soon agree again, so most notes are equal.  Fixed
samples of the notes are hashed, and every two samples make a key.  Keys are taken from
every word of the benchmark items and of the documents; where one agrees, the item is
compared with the document's window of the item's size by exact edit distance.  The number
of samples is the least that finds the wanted share of items when the items themselves are
edited as much as allowed.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import byte_view, chunks
from salesmart.session import ship_package, store

RECALL = 0.95  # share of fully edited items that keys have to find
MOST_SAMPLES = 12  # of a walk
TRIED_ITEMS = 200  # benchmark items that are edited to choose the number of samples
ITEMS_PER_PASS = 20_000  # benchmark items held by a task at once; more take further passes over the documents
CHUNK = 1 << 19
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


class Walk:
    """A random walk of so many steps, and samples of so many of its notes."""

    def __init__(self, steps: int, sampled: int):
        rng = np.random.default_rng(2016)
        self.steps = steps
        self.moves = rng.integers(0, 2, (steps, 256), dtype=np.int64)
        self.marks = rng.integers(0, 1 << 63, (steps, 256), dtype=np.uint64)
        self.noted = [np.sort(rng.choice(steps, sampled, replace=False)) for _ in range(MOST_SAMPLES)]

    def keys(self, data: np.ndarray, starts: np.ndarray, samples: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every two samples, the keys of the walks from ``starts`` and the last byte each depends on."""
        data = np.append(data, np.zeros(self.steps, np.uint8))
        sums, reach = np.zeros((samples, len(starts)), np.uint64), np.zeros((samples, len(starts)), np.int64)
        at, note = starts.astype(np.int64), np.empty(len(starts), np.uint8)
        mark, move = np.empty(len(starts), np.uint64), np.empty(len(starts), np.int64)
        for j in range(self.steps):
            np.take(data, at, out=note, mode="clip")
            if used := [k for k in range(samples) if j in self.noted[k]]:
                np.take(self.marks[j], note, out=mark, mode="clip")
                for k in used:
                    sums[k] ^= mark
                    if j == self.noted[k][-1]:
                        reach[k] = at
            at += np.take(self.moves[j], note, out=move, mode="clip")
        for number, (a, b) in enumerate(combinations(range(samples), 2)):
            yield (sums[a] * np.uint64(0x9E3779B97F4A7C15) + sums[b]) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(number), np.maximum(reach[a], reach[b])


#: Items too short for the first walk are found by the second.
WALKS = Walk(48, 7), Walk(22, 5)
SHORT = 96  # letters


def edited(text: str, edits: int, rng: random.Random) -> str:
    """``text`` with so many letters inserted, deleted or replaced at random."""
    letters = list(text)
    for _ in range(edits):
        at, gone = rng.randrange(len(letters) + 1), rng.randint(0, 1)
        letters[at:at + gone] = rng.choice(["", "e", "t", "q", " "] if gone else "etq ")
    return "".join(letters)


def samples_needed(items: list[str], walk: Walk, share: float, recall: float) -> int:
    """The least number of samples by whose keys ``recall`` of the items are found after edits of ``share`` of their length."""
    rng, first = random.Random(2016), []
    for text in rng.sample(items, min(len(items), TRIED_ITEMS)):
        found = []
        for version in (text, edited(text, int(share * len(text)), rng)):
            data = np.frombuffer(version.encode(), np.uint8)
            found.append([keys[reach < len(data)] for keys, reach in walk.keys(data, word_starts(data), MOST_SAMPLES)])
        pairs = combinations(range(MOST_SAMPLES), 2)
        first.append(min((b + 1 for (_, b), x, y in zip(pairs, *found) if np.isin(x, y).any()), default=MOST_SAMPLES))
    return max(2, sorted(first)[min(len(first) - 1, int(recall * len(first)))]) if first else 2


def word_starts(data: np.ndarray) -> np.ndarray:
    space = SPACE[data]
    return np.flatnonzero(~space & np.append(True, space[:-1])) if len(data) else np.zeros(0, np.int64)


def edit_distance_within(item: str, text: str, most: int) -> int | None:
    """Least edit distance between ``item`` and any part of ``text``, or None above ``most``.

    Bit-parallel: one column of the distance table is two integers of one bit per letter of the item.
    """
    if item in text:
        return 0
    size = len(item)
    where: dict[str, int] = {}
    for i, letter in enumerate(item):
        where[letter] = where.get(letter, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = size
    for letter in text:
        match = where.get(letter, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal
        best = min(best, distance)
    return best if best <= most else None


def by_length(items: list[tuple[int, str]]) -> tuple[list[tuple[int, str]], ...]:
    """The items that each of the two walks finds."""
    return [i for i in items if len(i[1]) >= SHORT], [i for i in items if len(i[1]) < SHORT]


def walk_samples(items: list[tuple[int, str]], share: float, recall: float = RECALL) -> list[int]:
    """Samples that each walk needs to find ``recall`` of its items after edits of ``share`` of their length."""
    return [samples_needed([t for _, t in group], walk, share, recall) for walk, group in zip(WALKS, by_length(items))]


def letters_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest eight bits of each letter of UTF-8 bytes, and the number of the letter that each byte belongs to."""
    more = (data & 0xC0) == 0x80
    before = np.append(np.uint8(0), data[:-1])
    low = np.where(more, (before & 3) << 6 | data & 0x3F, data).astype(np.uint8)
    return low[~np.append(more[1:], False)] if len(data) else low, np.cumsum(~more) - 1


def least_distances(blocks: np.ndarray, sizes: np.ndarray, which: np.ndarray, text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Least edit distance between block ``which`` and any part of ``text`` within ``width`` letters of a start, for many at once.

    ``blocks`` holds, per block of up to 64 letters and per letter, the bits of its places.
    """
    one = np.uint64(1)
    top = one << (sizes[which] - 1).astype(np.uint64)
    up, down, distance = np.full(len(which), ~np.uint64(0)), np.zeros(len(which), np.uint64), sizes[which].astype(np.int64)
    best = distance.copy()
    for k in range(width):
        match = blocks[which, text[np.clip(starts + k, 0, len(text) - 1)]]
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up), up & diagonal
        distance += ((rise & top) != 0).astype(np.int64) - ((fall & top) != 0)
        rise, fall = rise << one, fall << one
        up, down = fall | ~(diagonal | rise), rise & diagonal
        np.minimum(best, distance, out=best)
    return best


class WalkIndex:
    """Keys of every word of some items by one walk, to look document keys up in."""

    def __init__(self, walk: Walk, samples: int, items: list[tuple[int, str]]):
        self.walk, self.samples, rows = walk, samples, []
        for number, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            starts = word_starts(data)
            for keys, reach in walk.keys(data, starts, self.samples):
                inside = reach < len(data)
                rows.append((keys[inside], np.full(inside.sum(), number), starts[inside]))
        self.keys, self.number, self.start = (np.concatenate([r[i] for r in rows]) for i in range(3))
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.number, self.start = self.keys[order], self.number[order], self.start[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.keys >> np.uint64(42)).astype(np.int64)] = True

    def candidates(self, data: np.ndarray) -> set[tuple[int, int]]:
        """(place where an item would start, item) for each key that agrees."""
        starts, found = word_starts(data), set()
        for part in range(0, len(starts), 1 << 14):
            some = starts[part:part + (1 << 14)]
            for keys, _ in self.walk.keys(data, some, self.samples):
                hits = np.flatnonzero(self.maybe[(keys >> np.uint64(42)).view(np.int64)])
                low, high = np.searchsorted(self.keys, keys[hits]), np.searchsorted(self.keys, keys[hits], "right")
                for a, b, at in zip(low, high, some[hits]):
                    found.update((int(at - self.start[r]), int(self.number[r])) for r in range(a, b))
        return found


class ItemIndex:
    """Benchmark items (id, text), to search documents for; ``samples`` are those of each walk, as ``walk_samples`` gives them."""

    def __init__(self, items: list[tuple[int, str]], share: float, samples: list[int]):
        self.items = [(i, t, t.encode(), int(share * len(t))) for i, t in items]
        groups = by_length([(number, text) for number, (_, text) in enumerate(items)])
        self.walks = [WalkIndex(*walk, group) for *walk, group in zip(WALKS, samples, groups) if group]
        keyed = set().union(*(w.number.tolist() for w in self.walks))
        #: Items too short for any key count where they occur exactly.
        self.short: dict[bytes, list[int]] = {}
        for number, (_, _, raw, _) in enumerate(self.items):
            if number not in keyed:
                self.short.setdefault(raw, []).append(number)

    @cached_property
    def short_pattern(self) -> re.Pattern | None:
        return re.compile(b"|".join(map(re.escape, sorted(self.short, key=len, reverse=True)))) if self.short else None

    def _likely(self, data: np.ndarray) -> list[tuple[int, int]]:
        """The candidates of all walks, without those that cannot lie within the allowed distance.

        Of an item's blocks of 64 letters, one at least has no more than its share of the edits.
        """
        found = np.array(sorted(set().union(*(w.candidates(data) for w in self.walks))), np.int64).reshape(-1, 2)
        text, place = letters_of(data)
        numbers, block_of = np.unique(found[:, 1]), {}
        masks, sizes, offsets = [], [], []
        for number in numbers.tolist():
            letters = letters_of(np.frombuffer(self.items[number][2], np.uint8))[0]
            cuts = np.linspace(0, len(letters), -(-len(letters) // 64) + 1).astype(int)
            block_of[number] = range(len(masks), len(masks) + len(cuts) - 1)
            for a, b in zip(cuts, cuts[1:]):
                mask = np.zeros(256, np.uint64)
                np.bitwise_or.at(mask, letters[a:b], np.uint64(1) << np.arange(b - a, dtype=np.uint64))
                masks.append(mask), sizes.append(b - a), offsets.append(a)
        keep = np.zeros(len(found), bool)
        for part in range(0, len(found), 1 << 12):
            some = found[part:part + (1 << 12)]
            pairs = [(row, block) for row, number in enumerate(some[:, 1].tolist()) for block in block_of[number]]
            row, which = np.array(pairs, np.int64).T
            most = np.array([self.items[n][3] for n in some[:, 1].tolist()])
            slack = int(most.max()) + 8
            at = some[:, 0]
            first = np.where(at < 0, at, place[np.clip(at, 0, len(place) - 1)])[row] + np.array(offsets)[which] - slack
            least = least_distances(np.array(masks), np.array(sizes), which, text, first, 64 + 2 * slack)
            parts = np.array([len(block_of[n]) for n in some[:, 1].tolist()])
            np.logical_or.at(keep, part + row, least <= (most // parts)[row])
        return found[keep].tolist()

    def search(self, data: np.ndarray, ends: np.ndarray) -> dict[tuple[int, int], int]:
        """Edit distance of each item found in texts laid end to end, by (text, item)."""
        out: dict[tuple[int, int], int] = {}
        seen: dict[tuple[int, int], int] = {}
        for at, number in self._likely(data):
            _, text, raw, most = self.items[number]
            owner = int(np.searchsorted(ends, max(at, 0) + len(raw) // 2, "right"))
            key = owner, number
            if owner >= len(ends) or out.get(key) == 0 or at - seen.get(key, -1 << 40) < 8:
                continue
            first, last = int(ends[owner - 1]) if owner else 0, int(ends[owner])
            seen[key] = at
            slack = most + 8
            window = data[max(first, at - slack):min(last, at + len(raw) + slack)].tobytes()
            distance = 0 if raw in window else edit_distance_within(text, window.decode("utf-8", "ignore"), most)
            if distance is not None:
                out[key] = min(distance, out.get(key, distance))
        if self.short_pattern:
            for hit in self.short_pattern.finditer(data.tobytes()):
                owner = int(np.searchsorted(ends, hit.start(), "right"))
                if hit.end() <= ends[owner]:
                    out.update({(owner, number): 0 for number in self.short[hit.group()]})
        return out


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.2, recall: float = RECALL) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, distance), a row for each pair.

    An item is found where its edit distance to a part of the text is at most ``share``
    of its length; distance is the least one met.  ``docs`` needs doc_id and text,
    ``benchmark`` item_id and text.  ``recall`` is the share of items to find among those
    edited as much as allowed; exact ones are always found.  NULL and blank texts and items
    match nothing; an item too short for a walk, of about ten letters or fewer, only matches
    exactly.  Each task holds up to ITEMS_PER_PASS items in one pass over the documents, so a larger benchmark
    takes more passes, not more memory.
    """
    ship_package(docs.sparkSession)
    items = benchmark.where("trim(text) != ''").select("item_id", F.trim("text").alias("text")).distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()]

        samples = walk_samples(own, share, recall)

        def search(batches: Iterator[pa.RecordBatch], own: list = own, samples: list[int] = samples) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(own, share, samples)
            for batch in batches:
                data, offsets = byte_view(batch.column(1))
                ids, rows = batch.column(0), []
                for a, b in chunks(offsets, CHUNK):
                    hits = index.search(data[offsets[a]:offsets[b]], offsets[a + 1:b + 1] - offsets[a])
                    rows += [(ids[a + text].as_py(), index.items[number][0], distance) for (text, number), distance in hits.items()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["doc_id", "item_id", "distance"])

        some = docs.select("doc_id", "text").mapInArrow(search, "doc_id bigint, item_id bigint, distance bigint")
        if passes > 1:
            some = store(some, "passages")  # so that the driver holds the items of one pass at a time
        found = some if found is None else found.union(some)
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns; doc_id may repeat or be NULL."""
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = benchmark_passages(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark, share)
    leaks = store(found.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)
