"""Token merges, spelling variants and target resampling against plain Python versions."""

import hashlib
import math
import os
import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import bpe, spelling, target_sampling

EXTRA = "doc_id long, text string, word string, n long, score string, rank string, tie int, ids string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "Zoë's  wide   gap \n x", "ends in space ", "x" * 20_000, "é" * 70, "tab\tand space", "  ", "a  b", "é \x85 \x1c x"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a repeated row, a missing id, and columns whose names the jobs use themselves."""
    rows = [(i, t, "w", 1, "s", "r", 1, "i") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[4:5] + [(None, "no id", "w", 1, "s", "r", 1, "i")], EXTRA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], EXTRA)


def test_merged_ids_equal_the_tokenizers_and_decode_to_the_text(spark, odd_docs, no_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng = Tokenizer.from_file(file), random.Random(8)
    texts = ODD_TEXTS + ["".join(rng.choices("ab. \n,'s1é!<|\t　՘字🙂", k=60)) for _ in range(400)]
    texts += ["it's <|endoftext|> here<|endoftext|>", "We'll merge unbelievable internationalisation, aaaaaaaaaaaaaaaaaaa 1234567"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = docs.select("doc_id", bpe.encode_column(spark, docs["text"], file).alias("ids"))
    for row in encoded.select("*", bpe.decode_column(spark, F.col("ids"), file).alias("back")).collect():
        want = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want, texts[row.doc_id]
        assert row.back == tokenizer.decode(want, skip_special_tokens=False) == (texts[row.doc_id] or "")
    assert odd_docs.select(bpe.encode_column(spark, odd_docs["text"], file).alias("x")).where("size(x) = 0").count() == 2
    assert no_docs.select(bpe.encode_column(spark, no_docs["text"], file)).count() == 0
    cut = spark.createDataFrame([([tokenizer.encode("é").ids[0], 220],), (None,)], "ids array<int>")  # half of a letter, if it has two tokens
    got = [r[0] for r in cut.select(bpe.decode_column(spark, F.col("ids"), file)).collect()]
    assert got[0] == tokenizer.decode([tokenizer.encode("é").ids[0], 220], skip_special_tokens=False) and got[1] is None


def test_merges_go_by_rank_then_from_the_left():
    ranks, merged = {(2, 3): 0, (1, 2): 1, (8, 3): 2}, [8, 9, 7]
    assert bpe.merge_symbols([1, 2, 3, 3, 1, 2], ranks, merged) == [1, 7, 9]
    assert bpe.merge_symbols([1, 1, 1], {(1, 1): 0}, [5]) == [5, 1] and bpe.merge_symbols([], ranks, merged) == []


def test_ids_stay_the_same_when_kept_words_make_room(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        coder = bpe.Coder(f.read())
    texts = ["one two three four five", "two, six seven; two", "one two eight nine ten two"]
    expected = [coder.encode(t) for t in texts]
    monkeypatch.setattr(bpe, "CACHED_WORDS", 2)
    assert [coder.encode(t) for t in texts * 3] == expected * 3
    assert "two" in coder.spaced and "three" not in {**coder.spaced, **coder.spaced.older}


def test_latin_texts_are_split_as_the_tokenizer_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        coder = bpe.Coder(f.read())
    texts = [f"a{c}1{c}!{c}. {c}{c} x{c}\n {c}'s '{c}" for c in map(chr, range(ord(bpe.LATIN_END)))]
    assert [bpe.LATIN_WORDS.findall(t) for t in texts] == [[t[a:b] for _, (a, b) in coder.pre_tokenize(t)] for t in texts]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(words):
    """The expected rows, by comparing every two words."""
    out = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[w] = (form, n, len(near), -near[0][0] if form else None)
    return {w: (r[0], root_of(w, out), *r[1:]) for w, r in out.items()}


def root_of(word, rows):
    while rows[word][0]:
        word = rows[word][0]
    return word


@pytest.mark.parametrize("group_words", [20_000, 7])
def test_spelling_variants_equal_comparing_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)  # small groups are split and compared in parts
    rng = random.Random(4)
    words = {}
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(6, 9)))
        words[word] = rng.choice([5, 30, 30, 160, 900, 5000])
        for _ in range(6):
            at = rng.randrange(len(word) + 1)
            edited = word[:at] + rng.choice(["", "a", "é"]) + word[at + rng.randint(0, 1):]
            if len(edited) >= 6:
                words[edited] = rng.choice([5, 6, 30, 150])
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in got} == variants(words) and len(got) == len(words)
    assert any(r.root != (r.form or r.word) for r in got)


def test_words_are_counted_whole(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Colour COLOUR, colour's Àbcdef àbcdef short"), (2, None), (2, "colour-colour2colour ×÷abcd")], "doc_id long, text string")
    assert dict(spelling.count_words(docs, min_count=1).collect()) == {"colour": 6, "Àbcdef": 1, "àbcdef": 1, "×÷abcd": 1}
    assert dict(spelling.count_words(odd_docs, min_count=1).collect()) == {"x" * 20_000: 1, "é" * 70: 1}
    empty = spelling.spelling_variants(spelling.count_words(no_docs))
    assert empty.count() == 0 and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def runs(text):
    words = "".join(c if c > "\x7f" or c.isalnum() else " " for c in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")).split(" ")
    words = [w for w in words if w]
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_follows_its_definition(spark, odd_docs, no_docs):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["Alpha", "beta", "gamma,", "é ü", "10"], k=rng.choice([3, 19, 20, 60]))) for _ in range(700)] + [None, "", " "]
    texts += texts[:1] * 50
    target = ["beta beta gamma", "alpha 10", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    bucket = lambda f: crc32(f.encode()) % 10_000
    corpus, wanted = (Counter(bucket(f) for t in ts for f in runs(t)[1]) for ts in (texts, target))
    total, aimed = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((corpus[b] + 1) * (aimed + 10_000))))
    want = {}
    for i, t in enumerate(texts):
        n, features = runs(t)
        weight, h = sum(gain(bucket(f)) for f in features), int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    long = sorted((-r[3], i) for i, r in want.items() if r[0] >= 20)
    ranks = {i: k for k, (_, i) in enumerate(long[:5 * len(long) // 100], 1)}
    got = target_sampling.draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in got} == {i: (*r, ranks.get(i)) for i, r in want.items()}
    drawn = target_sampling.resample(odd_docs, docs, share=0.5, min_words=1)
    assert drawn.columns == odd_docs.columns and drawn.count() == sum(runs(t)[0] > 0 for t in [*ODD_TEXTS, "a", "no id"]) // 2
    assert target_sampling.draw_like(no_docs, no_docs).count() == 0


def test_ranks_are_exact_also_among_equal_keys(spark):
    keys = [7] * 4000 + list(range(3000))
    random.Random(1).shuffle(keys)
    rows = spark.createDataFrame([(k,) for k in keys], "k long").repartition(6)
    ranked = target_sampling.rank_highest(rows, ["k"], 0.7).collect()
    assert [k for _, k in sorted((r["rank"], r.k) for r in ranked if r["rank"])] == sorted(keys)[:4900]
    assert sorted(r["rank"] for r in ranked if r["rank"]) == list(range(1, 4901)) and len(ranked) == 7000
