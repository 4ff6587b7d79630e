"""Text quality: a generalised additive model with pairwise interactions.

Each text becomes a dozen plain measures (letter case, symbols, repetition, lines).
Shallow trees are boosted over one measure at a time, in turn, so the model ends up as
one lookup table per measure; then the most useful pairs of measures get a small
two-way table each.  A score is the sum of one table entry per measure and pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import byte_view
from salesmart.session import ship_package

MEASURES = ("log_bytes", "upper", "digit", "symbol", "stop_mark", "pipe", "space", "non_ascii", "byte_entropy",
            "word_length", "distinct_words", "repeated_neighbours", "distinct_lines", "line_length")


def _byte_classes() -> np.ndarray:
    groups = [range(65, 91), range(48, 58), b"!#$%&*+/<=>@[\\]^_`{}~", b".,;:?'\"()-", b"|", b" \t\n\r\x0b\x0c", range(128, 256)]
    out = np.zeros((256, len(groups)))
    for i, members in enumerate(groups):
        out[list(members), i] = 1
    return out


BYTE_CLASSES = _byte_classes()


def measure_texts(column: pa.Array) -> np.ndarray:
    """The measures of each text, one row per text; an empty text measures zero throughout."""
    data, offsets = byte_view(column)
    counts = np.zeros((len(column), 256))
    words_of = np.zeros((len(column), 5))
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        counts[i] = np.bincount(data[start:end], minlength=256)
        raw = data[start:end].tobytes()
        words, lines = raw.split(), raw.split(b"\n")
        n = len(words)
        if n:
            words_of[i] = (sum(map(len, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
                           len(set(lines)) / len(lines), np.log1p(len(raw) / len(lines)))
    size = np.maximum(counts.sum(1, keepdims=True), 1)
    share = counts / size
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(1, keepdims=True)
    return np.hstack([np.log1p(counts.sum(1, keepdims=True)), share @ BYTE_CLASSES, entropy, words_of])


@dataclass
class AdditiveModel:
    """Bin edges and log-odds tables: one per measure, one per chosen pair of measures."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of a good text, from sums of table entries."""
        logit = np.full(len(measures), self.intercept)
        for f, (edges, table) in enumerate(zip(self.edges, self.tables)):
            logit += table[np.searchsorted(edges, measures[:, f], "right")]
        for (a, b), table in self.pairs.items():
            logit += table[np.searchsorted(self.pair_edges[a], measures[:, a], "right"),
                           np.searchsorted(self.pair_edges[b], measures[:, b], "right")]
        return 1 / (1 + np.exp(-logit))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_cut(grad: np.ndarray, hess: np.ndarray, penalty: float) -> tuple[float, int]:
    """The cut of a histogram that fits best: its gain over no cut, and the bins left of it."""
    g, h = np.cumsum(grad), np.cumsum(hess)
    gain = g[:-1] ** 2 / (h[:-1] + penalty) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + penalty) - g[-1] ** 2 / (h[-1] + penalty)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(grad: np.ndarray, hess: np.ndarray, leaves: int, penalty: float) -> np.ndarray:
    """The value of each bin under a tree of a few leaves, grown by its best cut each time."""
    parts = [(0, len(grad))]
    while len(parts) < leaves:
        (gain, cut), i = max((_best_cut(grad[a:b], hess[a:b], penalty), i) for i, (a, b) in enumerate(parts))
        if gain <= 1e-9:
            break
        a, b = parts.pop(i)
        parts += [(a, a + cut), (a + cut, b)]
    out = np.zeros(len(grad))
    for a, b in parts:
        out[a:b] = grad[a:b].sum() / (hess[a:b].sum() + penalty)
    return out


def _pair_tree(grad: np.ndarray, hess: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """A tree that cuts the first measure and then each side by the second; its fit and its table."""
    best = (-1.0, np.zeros_like(grad))
    for cut in range(1, len(grad)):
        table, fit = np.zeros_like(grad), 0.0
        for rows in (slice(0, cut), slice(cut, None)):
            g, h = grad[rows].sum(0), hess[rows].sum(0)
            table[rows] = _tree(g, h, 2, penalty)
            fit += float((table[rows][0] * g).sum())
        best = max(best, (fit, table), key=lambda x: x[0])
    return best


def fit_additive_model(measures: np.ndarray, good: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 32,
                       pair_bins: int = 8, pairs: int = 6, penalty: float = 5.0) -> AdditiveModel:
    """Boost the tables on labelled measures (``good`` is 1 or 0).

    With no rows the model scores 0.5; with one kind of label it scores near that label.
    """
    n, width = measures.shape
    base = (good.sum() + 1) / (n + 2)
    edges = [_edges(measures[:, f], bins) if n else np.zeros(0) for f in range(width)]
    pair_edges = [_edges(measures[:, f], pair_bins) if n else np.zeros(0) for f in range(width)]
    model = AdditiveModel(float(np.log(base / (1 - base))), edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, {})
    if not n or good.min() == good.max():
        return model
    binned = [np.searchsorted(e, measures[:, f], "right") for f, e in enumerate(edges)]
    coarse = [np.searchsorted(e, measures[:, f], "right") for f, e in enumerate(pair_edges)]
    logit = np.full(n, model.intercept)

    def histograms(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return np.bincount(cells, good - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for f, cells in enumerate(binned):
            step = rate * _tree(*histograms(cells, len(edges[f]) + 1), 3, penalty)
            model.tables[f] += step
            logit += step[cells]
    cells_of, fits = {}, {}
    for a, b in combinations(range(width), 2):
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        cells_of[a, b] = coarse[a] * shape[1] + coarse[b]
        fits[a, b] = _pair_tree(*(x.reshape(shape) for x in histograms(cells_of[a, b], shape[0] * shape[1])), penalty)[0]
    for pair in sorted(fits, key=fits.get, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros((len(pair_edges[pair[0]]) + 1, len(pair_edges[pair[1]]) + 1))
    for _ in range(rounds // 5):
        for pair, table in model.pairs.items():
            step = rate * _pair_tree(*(x.reshape(table.shape) for x in histograms(cells_of[pair], table.size)), penalty)[1]
            table += step
            logit += step.ravel()[cells_of[pair]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Learn from ``labels`` (doc_id, quality 1 or 0) on the texts of ``docs`` (doc_id, text).

    About ``max_rows`` labelled documents are used, chosen by a hash of their id; rows
    with a NULL label or id are left out.  That bound is what makes the broadcast and
    the measures brought to the driver safe.
    """
    ship_package(docs.sparkSession)
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    measures = F.arrow_udf(lambda text: pa.array(list(measure_texts(text)), pa.list_(pa.float64())), "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(measures("text").alias("m"), "quality").toPandas()
    values = np.array(rows["m"].tolist(), float).reshape(len(rows), len(MEASURES))
    return fit_additive_model(values, rows["quality"].to_numpy(float))


def quality_score(model: AdditiveModel, text: str | Column = "text") -> Column:
    """Probability, 0 to 1, that a text is good; a NULL text scores as an empty one."""
    return F.arrow_udf(lambda column: pa.array(model.score(measure_texts(column))), "double")(text)


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    return docs.where(quality_score(model, docs["text"]) >= threshold)
