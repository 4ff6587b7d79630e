"""Remove personal data and the words that give it away.

Four kinds of personal data are found by their form.  Each value found is then an entity
to protect, and the whole corpus tells how much a nearby word reveals about it: the share
of the entity's information that the word carries, pointwise mutual information over
information content.  Words above one threshold are replaced by a general term, words
above a higher one are taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import store

#: Kind, what a text must contain to have any, and the form.  Lookbehinds only spare
#: searches that start inside a run that has already failed; they exclude no match.
FORMS = (
    ("email", r"@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
)
NEAR_WORDS = 6  # on either side of an entity, in which a word can give it away
MIN_CONTEXTS = 3  # different surroundings in which entity and word have to meet
GENERALISE, REMOVE = 0.9, 0.98  # shares of an entity's information that a word may not reach
CONTEXT = 400  # letters on either side of an entity that are searched for these words
PIECE = 4000  # letters into which a text is cut to read contexts
CHUNK = 256  # spans that are put together at a time
SPAN = "array<struct<start:int,end:int,value:string>>"


def _luhn(digits: Column) -> Column:
    size = F.length(digits)

    def value(i: Column) -> Column:
        digit = F.substring(digits, i, 1).cast("int") * F.when((size - i) % 2 == 1, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & \
            F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(999)) <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _matches(text: Column, form: Column) -> Column:
    """All matches of a form as spans: start, end (exclusive) and value, in characters.

    Places add up from the lengths of the matches and of the text between them, first within
    chunks and then over chunks, as an array that grows by one is copied each time.
    """
    found, between = F.regexp_extract_all(text, form, F.lit(0)), F.split(text, form, -1)
    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda f, b: F.struct(f.alias("f"), F.length(b).alias("b"), F.length(f).alias("n")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["b"]
        end = start + pair["n"]
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["f"].alias("value")))).alias("spans"))

    def moved(state: Column, chunk: Column) -> Column:
        return F.struct((state["at"] + chunk["at"]).alias("at"), F.concat(state["chunks"], F.array(F.transform(chunk["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value"))))).alias("chunks"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    no_chunks = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("chunks"))

    def spans(pairs: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / CHUNK).cast("int")), lambda k: F.aggregate(
            F.slice(pairs, k * CHUNK + 1, CHUNK), nothing, step))
        return F.flatten(F.aggregate(chunks, no_chunks, moved, lambda state: state["chunks"]))

    return F.get(F.transform(F.array(pairs), spans), F.lit(0))  # names the pairs, so that they are found once and not for each chunk


def personal_spans(text: Column, kind: str) -> Column:
    """Valid spans of one kind of personal data; empty for NULL."""
    (needs, form), = [(n, f) for k, n, f in FORMS if k == kind]
    has = text.contains("@") if kind == "email" else text.rlike(needs)
    return F.when(has, F.filter(_matches(text, F.lit(form)), lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(SPAN))


def _terms(text: Column) -> Column:
    """Words of a text in lower case, letters and digits only, of three at least."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) >= 3)


def _surroundings(text: Column, spans: Column) -> Column:
    """The value of each span as ``entity``, with the words around it as ``terms``.

    The text is cut into pieces first, as taking a part of a long text reads all before it.
    """

    def part(pieces: Column, start: Column) -> Column:
        """CONTEXT letters from a place on."""
        k = F.floor(start / PIECE).cast("int")
        both = F.concat(F.coalesce(F.get(pieces, k), F.lit("")), F.coalesce(F.get(pieces, k + 1), F.lit("")))
        return F.substring(both, start - k * PIECE + 1, F.lit(CONTEXT))

    def around(pieces: Column) -> Column:
        def words(s: Column) -> Column:
            left = F.when(s["start"] > CONTEXT, F.regexp_replace(part(pieces, s["start"] - CONTEXT), r"^[\p{L}\p{N}]+", "")).otherwise(
                F.substring(F.coalesce(F.get(pieces, F.lit(0)), F.lit("")), F.lit(1), s["start"]))
            right = part(pieces, s["end"])
            right = F.when(F.length(right) == CONTEXT, F.regexp_replace(right, r"[\p{L}\p{N}]+$", "")).otherwise(right)
            # a word that the end of the context may cut is left out
            return F.struct(s["value"].alias("entity"), F.array_distinct(F.concat(
                F.slice(F.reverse(_terms(left)), 1, NEAR_WORDS), F.slice(_terms(right), 1, NEAR_WORDS))).alias("terms"))

        return F.transform(spans, words)

    return F.get(F.transform(F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))), around), F.lit(0))


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Words that give protected entities away: (term, disclosure), disclosure from GENERALISE to 1.

    ``found`` has text and ``spans`` of each document with personal data.  An entity
    and a word have to meet in MIN_CONTEXTS different surroundings, so copies of one
    passage prove nothing.  How much a word then reveals is counted in documents throughout,
    copies included.
    """
    numbered = found.select(F.monotonically_increasing_id().alias("row"), _surroundings(F.col("text"), F.col("spans")).alias("near"))
    near = store(numbered.select("row", F.inline("near")), "surroundings")
    total = docs.select(F.count(F.lit(1))).scalar()

    def disclosure(documents: str) -> Column:
        """Mutual information over information content, for a word in so many documents."""
        share = F.log2(F.greatest(documents, "n_both") / F.col("n_both")) / F.log2(total / F.col("n_entity"))
        return F.when(F.col("n_entity") < total, F.lit(1.0) - share)

    met = near.select("entity", "terms").distinct().select("entity", F.explode("terms").alias("term"))
    met = met.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("contexts")).where(F.col("contexts") >= MIN_CONTEXTS)
    both = near.select("row", "entity", F.explode("terms").alias("term")).distinct().groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both"))
    entities = near.select("row", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    pairs = met.join(both, ["entity", "term"]).join(entities, "entity").select("entity", "n_entity", "term", "n_both")
    # a word near entities in many documents is in at least as many, which already rules out common words
    around = near.select("row", F.explode("terms").alias("term")).distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_near"))
    pairs = store(pairs.join(around, "term").where(disclosure("n_near") >= GENERALISE), "near-terms")
    candidates = store(pairs.select("term").distinct(), "candidate-terms")
    words = docs.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    occurs = words.join(candidates, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    scored = pairs.join(occurs, "term").groupBy("term").agg(F.max(disclosure("n_term")).alias("disclosure"))
    return scored.where(F.col("disclosure") >= GENERALISE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data and revealing words of every document: (doc_id, text, email, ip, card, phone, term).

    ``docs`` needs doc_id and text; other columns are ignored.  The last five are arrays
    of spans with start and end (exclusive) in characters; those of a term also carry its
    disclosure as their value.  A NULL text counts as empty and has none.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = [kind for kind, _, _ in FORMS]
    found = docs.select("doc_id", "text", *[personal_spans(F.col("text"), kind).alias(kind) for kind in kinds])
    held = store(found.select("doc_id", "text", F.concat(*kinds).alias("spans")).where(F.size("spans") > 0), "entities")
    terms = store(revealing_terms(held, docs), "revealing-terms")
    # words belong to a text, whatever the id of its document
    words = docs.select(F.xxhash64("text").alias("of"), F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    hits = store(words.join(terms, "term").groupBy("of").agg(F.collect_set(F.struct("term", "disclosure")).alias("hits")), "term-hits")
    joined = found.join(hits, F.xxhash64(found.text) == hits.of, "left")

    def places(hit: Column) -> Column:
        alone = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])"), hit["term"], F.lit(r"(?![\p{L}\p{N}])"))
        return F.transform(_matches(F.col("text"), alone), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), hit["disclosure"].cast("string").alias("value")))

    spans = F.flatten(F.transform("hits", lambda h: F.when(F.contains(F.lower("text"), h["term"]), places(h)).otherwise(F.array().cast(SPAN))))
    apart = F.filter(spans, lambda s: (s["end"] > s["start"]) & ~F.exists(F.concat(*kinds), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return joined.select("doc_id", "text", *kinds, F.when(F.col("hits").isNotNull(), F.array_sort(apart)).otherwise(F.array().cast(SPAN)).alias("term"))


def sanitize(docs: DataFrame) -> DataFrame:
    """Clean texts: (doc_id, text), with personal data as ``[EMAIL]`` and the like.

    Revealing words become ``[NUMBER]`` or ``[TERM]``, or go altogether when their
    disclosure reaches REMOVE.  Where spans overlap, the one that starts first counts.
    """
    kinds = [kind for kind, _, _ in FORMS]
    mark = lambda kind: F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("by")))
    general = F.transform("term", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(s["value"].cast("double") >= REMOVE, "").when(
        F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]).rlike("^[0-9]+$"), "[NUMBER]").otherwise("[TERM]").alias("by")))
    spans = F.array_sort(F.concat(*[mark(kind) for kind in kinds], general))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(spans, start, lambda s, x: F.when(x["start"] < s["at"], s).otherwise(F.struct(x["end"].alias("at"), F.concat(
        s["parts"], F.array(F.substring(F.col("text"), s["at"] + 1, x["start"] - s["at"]), x["by"])).alias("parts"))),
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return find_personal_data(docs).select("doc_id", clean.alias("text"))


def span_digests(docs: DataFrame) -> DataFrame:
    """What was found in every document, in brief.

    (doc_id, n_email, n_ip, n_card, n_phone, base_sha256 over the personal data's spans,
    spans: all spans, revealing words included, as kind:start:end joined by commas).
    """
    kinds = [kind for kind, _, _ in FORMS]
    listed = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    base = F.concat(*[listed(kind) for kind in kinds])
    return find_personal_data(docs).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, listed("term")), ",").alias("spans"))
