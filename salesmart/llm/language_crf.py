"""Language of each word in mixed-language text, and of whole texts, by a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its letter trigrams, its first and last
three letters, and the word itself.  Learned transition weights tie neighbouring words
together, so a borrowed word keeps the language of its surroundings.  Forward-backward
gives each word a probability per language; a text's language has the largest sum.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import ship_package

TRIGRAMS, AFFIXES, LEXICON = 1 << 16, 1 << 14, 1 << 17  # hashed weights per kind of evidence
CHAIN = 256  # words labelled together; a longer text is a row of chains
CHUNK = 2_000_000  # characters whose evidence is held at once


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """Words of some texts: the text each is from, its number of letters, and its hashed evidence."""

    text: np.ndarray
    size: np.ndarray
    trigrams: np.ndarray
    single: np.ndarray  # (3, words): first letters, last letters, whole word


def _mix(*parts: np.ndarray) -> np.ndarray:
    out = np.full(len(parts[0]), 17, np.uint32)
    for part in parts:
        out = (out ^ part) * np.uint32(0x9E3779B1)
        out ^= out >> np.uint32(15)
    return out


def find_words(texts: list[str | None]) -> Words:
    """Runs of letters, in lower case, of each text (None: empty)."""
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n".join(lowered) + "\n\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0)]).astype(np.uint32)
    at = np.flatnonzero(codes)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros((3, 0), np.int64))
    first = np.flatnonzero(codes[at - 1] == 0)
    starts, ends = at[first], at[np.append(first[1:], len(at)) - 1]
    size = ends - starts + 1
    place = (np.arange(len(at)) - np.repeat(first, size)).astype(np.uint32)
    whole = np.add.reduceat(_mix(codes[at], place), first)
    limits = np.cumsum([0] + [len(t) + 1 for t in lowered]) + 1
    single = np.stack([
        _mix(codes[starts], codes[starts + 1], codes[starts + 1] * codes[starts + 2]) % AFFIXES,
        _mix(codes[ends], codes[ends - 1], codes[ends - 1] * codes[np.maximum(ends, 2) - 2]) % AFFIXES + AFFIXES,
        whole % LEXICON + 2 * AFFIXES,
    ]).astype(np.int64)
    return Words(np.searchsorted(limits, starts, "right") - 1, size, (_mix(codes[at - 1], codes[at], codes[at + 1]) % TRIGRAMS).astype(np.int64), single)


@dataclass
class LanguageModel:
    """Languages in alphabetical order, evidence weights per language, and transition weights."""

    languages: list[str]
    trigrams: np.ndarray
    single: np.ndarray
    moves: np.ndarray

    def evidence(self, words: Words) -> np.ndarray:
        first = np.cumsum(words.size) - words.size
        return np.stack([np.add.reduceat(t[words.trigrams], first) / np.sqrt(words.size) + s[words.single].sum(0)
                         for t, s in zip(self.trigrams, self.single)], axis=1)

    def label(self, evidence: np.ndarray, chains: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
        """Probability of each language for each word; ``chains`` has the start of each chain of words.

        ``pairs``, when given, takes the expected count of each transition.
        """
        power = np.exp(evidence - evidence.max(1, keepdims=True))
        move = np.exp(self.moves)
        lengths = np.diff(np.append(chains, len(evidence)))
        order = np.argsort(-lengths, kind="stable")
        starts, active = chains[order], len(chains) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), "right")
        forward = np.empty_like(power)
        a = power[starts]
        for t, n in enumerate(active):
            at = starts[:n] + t
            a = power[at] if t == 0 else (a[:n] @ move) * power[at]
            a /= a.sum(1, keepdims=True)
            forward[at] = a
        b = np.ones_like(power[starts])
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            back = power[at] * b[:n]
            if pairs is not None and t:
                both = forward[at - 1][:, :, None] * move * back[:, None, :]
                pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
            forward[at] *= b[:n]
            b[:n] = back @ move.T
            b[:n] /= b[:n].sum(1, keepdims=True)
        return forward / forward.sum(1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the words' probability; ``und`` and 0 without a word."""
        sums = np.zeros((len(texts), len(self.languages)))
        first, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size < CHUNK and i + 1 < len(texts):
                continue
            words = find_words(texts[first:i + 1])
            if len(words.text) and self.languages:
                chance = self.label(self.evidence(words), _chains(words.text))
                for k in range(len(self.languages)):
                    sums[first:i + 1, k] = np.bincount(words.text, chance[:, k], i + 1 - first)
            first, size = i + 1, 0
        total = sums.sum(1)
        names = [*self.languages, "und"]
        best = np.where(total > 0, sums.argmax(1) if self.languages else 0, len(self.languages))
        return [names[k] for k in best], np.where(total > 0, sums.max(1, initial=0) / np.maximum(total, 1e-9), 0.0)


def _chains(text: np.ndarray) -> np.ndarray:
    """Start of each chain: a text's first word, and every CHAIN-th after it."""
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    return np.flatnonzero(place % CHAIN == 0)


def fit_language_model(texts: list[str], languages: list[str], epochs: int = 4, batch: int = 400, rate: float = 0.3,
                       seed: int = 1) -> LanguageModel:
    """Learn from texts of one known language each.

    Texts are cut into stretches of up to 25 words, and each training chain joins three
    stretches drawn at random, so the chain changes language now and then and the
    transition weights are learned from such changes.
    """
    names = sorted(set(languages))
    size = len(names)
    model = LanguageModel(names, np.zeros((size, TRIGRAMS)), np.zeros((size, 2 * AFFIXES + LEXICON)), np.zeros((size, size)))
    pieces = []
    for text, language in zip(texts, languages):
        tokens = text.split()
        pieces += [(" ".join(tokens[i:i + 25]), names.index(language)) for i in range(0, len(tokens), 25)]
    squares = [np.full_like(x, 1e-2) for x in (model.trigrams, model.single, model.moves)]
    rng = np.random.default_rng(seed)
    for _ in range(epochs if size > 1 else 0):
        order = rng.permutation(len(pieces))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            words = find_words([pieces[i][0] for i in chosen])
            if not len(words.text):
                continue
            truth = np.array([pieces[i][1] for i in chosen])[words.text]
            chains = np.flatnonzero(np.append(True, words.text[1:] // 3 != words.text[:-1] // 3))
            expected = np.zeros((size, size))
            miss = np.eye(size)[truth] - model.label(model.evidence(words), chains, expected)
            inside = np.setdiff1d(np.arange(1, len(truth)), chains)
            seen = np.bincount(truth[inside - 1] * size + truth[inside], minlength=size * size).reshape(size, size)
            share = miss / np.sqrt(words.size)[:, None]
            steps = (np.stack([np.bincount(words.trigrams, np.repeat(share[:, k], words.size), TRIGRAMS) for k in range(size)]),
                     np.stack([np.bincount(words.single.ravel(), np.tile(miss[:, k], 3), 2 * AFFIXES + LEXICON) for k in range(size)]),
                     seen - expected)
            for weights, square, step in zip((model.trigrams, model.single, model.moves), squares, steps):
                step = step / len(chosen)
                square += step * step
                weights += rate * step / np.sqrt(square)
    model.trigrams, model.single = model.trigrams.astype(np.float32), model.single.astype(np.float32)
    return model


def train_language_model(docs: DataFrame, rows_per_language: int = 250) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang) that have a text and a language.

    About ``rows_per_language`` documents of each language are used, whole, chosen by a
    hash of their id; that bound is what makes bringing them to the driver safe.
    Without any such row the model answers ``und``.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit_language_model([], [])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1.0, rows_per_language / n) * (1 << 30)))])
    rows = known.where(draw < share[F.col("lang")]).orderBy("doc_id", "text").toPandas()
    return fit_language_model(rows["text"].tolist(), rows["lang"].tolist())


def predict_language(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """struct(lang_pred, score) for a text column of ``docs``; ``und`` and 0 for a NULL text or one without a letter."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = model.predict(column.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)
