"""Similarity digests of texts from their least probable byte windows.

Every 64-byte window of a text is ranked by how far its entropy lies from that of common
prose: the further, the rarer.  A window that stays the rarest of its neighbourhood for
long enough is a feature.  Features go, in order of appearance, into a chain of small
Bloom filters, and two digests are compared by how many bits their filters share beyond
what chance explains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.llm.texts import byte_view, chunks

WINDOW = 64  # bytes of a window, and windows of a neighbourhood
TYPICAL, FLOOR = 3.85, 2.0  # entropy in bits of common prose; below the floor a window is filler
STAYS = 16  # neighbourhoods in which a window must be the rarest
FILTER_BITS, HASHES, CAPACITY = 2048, 5, 160  # of one Bloom filter; features it takes
CHUNK = 1 << 18


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Growth of sum(c * log2 c) as a byte's count reaches c, and the rank of each such sum."""
    c = np.arange(1, WINDOW + 1)
    total = np.concatenate([[0], np.round(1000 * c * np.log2(c))]).astype(np.int32)
    entropy = np.log2(WINDOW) - np.arange(total[-1] + 1) / 1000 / WINDOW
    rank = np.where(entropy < FLOOR, 5000 - 1000 * entropy, 4000 - 1000 * abs(entropy - TYPICAL))
    return np.concatenate([[0], np.diff(total)]).astype(np.int32), rank.astype(np.int64)


GROWTH, RANK = _tables()
_rng = np.random.default_rng(64)
MULTIPLIERS = _rng.integers(1, 1 << 63, WINDOW, dtype=np.uint64) | np.uint64(1)


def _windows(data: np.ndarray) -> np.ndarray:
    """For each window, the sum of c * log2 c over its byte counts c, in thousandths."""
    n = len(data)
    ahead, behind = np.zeros(n, np.uint8), np.zeros(n, np.uint8)  # equal bytes among the 63 after and before
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    first = int(GROWTH[:WINDOW + 1].cumsum()[np.bincount(data[:WINDOW])].sum())
    moves = GROWTH[behind[WINDOW:] + 1] - GROWTH[ahead[:n - WINDOW] + 1]
    # the byte that enters counts those within its new window; the one that leaves, within its old one
    return first + np.concatenate([[0], np.cumsum(moves, dtype=np.int64)])


def _features(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start of each feature in texts laid end to end (``ends``: where each text ends)."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int64)
    rank = RANK[_windows(data)]
    for end in ends[:-1]:
        rank[max(0, end - WINDOW + 1):end] = 1 << 20  # windows over two texts
    far = np.full(WINDOW - 1, 1 << 20, np.int64)
    low = (np.concatenate([far, rank, far]) << 32) | np.arange(n + 2 * len(far))
    step = 1
    while step < WINDOW:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    at = low & 0xFFFFFFFF
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    stays = np.diff(np.append(starts, len(at)))
    found = (stays >= STAYS) & (low[starts] >> 32 < 1 << 20)
    return at[starts][found] - len(far)


def _digest_chunk(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    texts = len(offsets) - 1
    at = _features(data, offsets[1:])
    owner = np.searchsorted(offsets, at, "right") - 1
    hashes = (data[at[:, None] + np.arange(WINDOW)].astype(np.uint64) + np.uint64(1)) @ MULTIPLIERS if len(at) else np.zeros(0, np.uint64)
    bare = np.setdiff1d(np.flatnonzero(np.diff(offsets)), owner)  # short texts count as one window
    whole = [int((np.resize(np.append(data[offsets[i]:offsets[i + 1]], 0), WINDOW).astype(np.uint64) + np.uint64(1)) @ MULTIPLIERS)
             ^ int(offsets[i + 1] - offsets[i]) for i in bare]
    owner, hashes = np.append(owner, bare), np.append(hashes, np.array(whole, np.uint64))
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    _, first = np.unique(np.rec.fromarrays([owner, hashes]), return_index=True)
    first.sort()
    owner, hashes = owner[first], hashes[first]
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    counts = np.bincount(owner, minlength=texts)
    filters = -(-counts // CAPACITY)
    base = np.cumsum(filters) - filters
    row = base[owner] + (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) // CAPACITY
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for k in range(HASHES):
        bits[row, (hashes >> np.uint64(9 + 11 * k)) & np.uint64(FILTER_BITS - 1)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[b:b + f].tobytes() for b, f in zip(base, filters)]


def digest_texts(column: pa.Array) -> list[bytes]:
    """The chained filters of each text as bytes; empty for an empty text."""
    data, offsets = byte_view(column)
    out: list[bytes] = []
    for a, b in chunks(offsets, CHUNK):
        out += _digest_chunk(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
    return out


def compare_digests(a: bytes | None, b: bytes | None) -> float:
    """Likeness of two digests from 0 to 1: the mean, over the shorter chain, of its filters' best overlap."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    a, b = sorted((a, b), key=lambda x: (len(x), x))
    x, y = (np.frombuffer(s, np.uint64).reshape(-1, FILTER_BITS // 64) for s in (a, b))
    nx, ny = (np.bitwise_count(s).sum(1, dtype=np.int64) for s in (x, y))
    total = 0.0
    for filter_bits, n in zip(x, nx):
        shared = np.bitwise_count(y & filter_bits).sum(1, dtype=np.int64)
        chance, most = n * ny / FILTER_BITS, np.minimum(n, ny)
        total += float(np.max((shared - chance) / np.maximum(most - chance, 1)))
    return min(1.0, max(0.0, total / len(x)))


def digest(text: str | Column = "text") -> Column:
    """Similarity digest of a text in binary; equal texts have equal digests, NULL counts as empty."""
    return F.arrow_udf(lambda column: pa.array(digest_texts(column), pa.binary()), "binary")(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Likeness of two digests, 0 to 1; two empty ones are alike, an empty one is like no other."""
    return F.arrow_udf(lambda x, y: pa.array([compare_digests(p or b"", q or b"") for p, q in zip(x.to_pylist(), y.to_pylist())],
                                             pa.float64()), "double")(a, b)
