"""Licences named or quoted in documents, recognised by the sentences that state them.

A text is brought to one spelling and searched for known licence sentences, however many
stand side by side.  The identifiers of those found, in order, are then matched against
ordered rules: the first rule whose sequence occurs names a licence and takes its
sentences, and what no rule takes is reported as unknown.  A sentence that says what the
licence is not names none, and reserved rights count only where no licence grants any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\s*#/]+"  # white space and comment marks, which count as one space

#: Texts without any of these words hold no known sentence.
HINT = "(?i)licen[sc]|copyright|redistribut|permission|public domain|as is|ed under|rights reserved|endorse".replace(" ", GAP)

VERSION = r"([0-9.]*[0-9])"
UNDER = r"(?:licensed|released|distributed) under (?:the )?(?:terms of (?:the )?)?"
GNU = (("gpl", "(?:general public license|gpl)"), ("lgpl", "(?:(?:lesser|library) general public license|lgpl)"), ("agpl", "(?:affero general public license|agpl)"),
       ("gfdl", "(?:free documentation license|fdl)"))
GNU_VERSION = rf"(?: \([a-z ]+\))?,?(?: as published by the free software foundation)?[,;:]?(?: either)? ?(?:version|v\.?) ?{VERSION}"
CREATIVE_COMMONS = (("by-nc-sa", "-non-?commercial-share ?alike"), ("by-nc-nd", "-non-?commercial-no ?deriv(?:ative)?s"), ("by-nc", "-non-?commercial"),
                    ("by-sa", "-share ?alike"), ("by-nd", "-no ?deriv(?:ative)?s"), ("by", ""))

#: Words before a known sentence that turn it round, such as "is not licensed".
DENIAL = r"(?<![a-z])(?:not|never|no longer) (?:(?!and |but |or |only |just )[a-z]+ ){0,3}?"

RESERVED = "all-rights-reserved"

#: Known sentences in normal spelling, and their identifiers; $1 and $2 are parts of the sentence.
#: An identifier that starts with "is-" has the name of a licence in it.
SENTENCES = (
    (rf"licensed under (?:the )?(?:terms of the )?apache license,? version {VERSION}", "is-apache-$1"),
    *((rf"under (?:the )?(?:terms of (?:the )?)?gnu {words}{GNU_VERSION}", f"is-{name}-$1") for name, words in GNU),
    *((rf"under (?:the )?terms of version {VERSION} of the gnu {words}", f"is-{name}-$1") for name, words in GNU),
    *((rf"gnu {words},? version {VERSION}, (?:[0-9]+ )?[a-z]+ [0-9]{{4}}", f"is-{name}-$1") for name, words in GNU),
    (rf"apache license,? version {VERSION}, [a-z]+ [0-9]{{4}}", "is-apache-$1"),
    (rf"artistic license,? (?:version )?{VERSION}", "is-artistic-$1"),
    (r"the \"artistic license\" preamble", "is-artistic-1.0"),
    (rf"cc0 {VERSION} universal", "is-cc0-$1"),
    *((rf"creative commons attribution{words} {VERSION} international public license", f"is-cc-{name}-$1") for name, words in CREATIVE_COMMONS),
    (rf"{UNDER}mit license", "is-mit"),
    (rf"{UNDER}(?:bsd[ -]([23])-clause|([23])-clause bsd) license", "is-bsd-$1$2-clause"),
    (rf"(?:licensed|released) under (?:a |the )?cc[ -](by(?:-nc)?(?:-sa|-nd)?)[ -]{VERSION}", "is-cc-$1-$2"),
    *((rf"under (?:a |the )?creative commons attribution{words} {VERSION}", f"is-cc-{name}-$1") for name, words in CREATIVE_COMMONS),
    (rf"mozilla public license,? (?:version|v\.?) ?{VERSION}", "is-mpl-$1"),
    (r"released into the public domain|dedicated (?:the work )?to the public domain", "is-public-domain"),
    (r"permission is hereby granted, free of charge, to any person obtaining a copy", "mit-grant"),
    (r"the above copyright notice and this permission notice shall be included in all copies", "mit-notice"),
    (r"permission to use, copy, modify, and(?: or)? distribute this software for any purpose", "isc-grant"),
    (r"the software is provided \"as is\"", "as-is"),
    (r"redistribution and use in source and binary forms, with or without modification, are permitted", "bsd-grant"),
    (r"redistributions of source code must retain the above copyright notice", "bsd-source"),
    (r"redistributions in binary form must reproduce the above copyright notice", "bsd-binary"),
    (r"neither the name of .{1,200}? may be used to endorse or promote products", "bsd-endorse"),
    (r"this software is provided by .{1,200}? \"as is\"", "bsd-as-is"),
    (r"all rights reserved", RESERVED),
)

#: A tag with one licence or an expression of several, and the names in it.
SPDX_NAME = r"[a-z0-9.+-]*[a-z0-9+]"
SPDX = rf"spdx-license-identifier: ?[( ]*{SPDX_NAME}(?:[) ]* (?:or|and|with) [( ]*{SPDX_NAME})*"

#: Ordered rules: a longer sequence stands before the shorter ones it contains.  $1 is the name in an identifier.
RULES = (
    ("$1", r"is-(\S+)"),
    ("bsd-3-clause", "bsd-grant bsd-source bsd-binary bsd-endorse bsd-as-is"),
    ("bsd-3-clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("bsd-2-clause", "bsd-grant bsd-source bsd-binary bsd-as-is"),
    ("bsd-2-clause", "bsd-grant bsd-source bsd-binary"),
    ("mit", "mit-grant mit-notice as-is"),
    ("mit", "mit-grant mit-notice"),
    ("isc", "isc-grant as-is"),
    ("isc", "isc-grant"),
)


def one_spelling(text: Column) -> Column:
    """A text in lower case, with plain quotes, single spaces, no comment marks, and license with an s."""
    tagged = F.regexp_replace(text, r"(?i)(spdx-license-identifier:[^\n]*)", "$1.")  # a tag ends with its line
    plain = F.lower(F.regexp_replace(tagged, GAP, " "))
    plain = F.regexp_replace(F.translate(plain, "“”‘’", "\"\"''"), "``|''", "\"")
    return F.replace(plain, F.lit("licence"), F.lit("license"))


def sentence_ids(plain: Column) -> Column:
    """Identifiers of all known sentences in a text of one spelling, in order."""
    def ids(found: Column) -> Column:
        names = F.regexp_extract_all(F.substring_index(found, ":", -1), F.lit(SPDX_NAME), F.lit(0))
        tag = F.transform(F.filter(names, lambda n: ~n.isin("or", "and", "with")), lambda n: F.concat(F.lit("is-"), n))
        known = F.when(found.startswith("spdx-"), tag).when(found.rlike(f"^{DENIAL}"), F.array(F.lit("denied")))
        for pattern, name in SENTENCES:
            known = known.when(found.rlike(f"^(?:{pattern})$"), F.array(F.regexp_replace(found, f"^(?:{pattern})$", name)))
        return known

    any_known = "|".join(f"(?:{pattern})" for pattern in (SPDX, *(pattern for pattern, _ in SENTENCES)))
    return F.flatten(F.transform(F.regexp_extract_all(plain, F.lit(f"(?:{DENIAL})?(?:{any_known})"), F.lit(0)), ids))


def _apply_rules(ids: Column) -> Column:
    """struct(licenses, rest) after each rule, in order, took its sequences out of ``ids``; rest is a line of identifiers."""
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(rf"(?<!\S){ids} ").alias("ids")) for name, ids in RULES])
    told = F.filter(ids, lambda i: ~i.isin("denied", RESERVED))
    start = F.struct(F.array().cast("array<string>").alias("licenses"), F.array_join(F.transform(told, lambda i: F.concat(i, F.lit(" "))), "").alias("rest"))
    return F.aggregate(rules, start, lambda s, r: F.struct(
        F.concat(s["licenses"], F.transform(F.regexp_extract_all(s["rest"], r["ids"], F.lit(0)), lambda m: F.regexp_replace(m, r["ids"], r["name"]))).alias("licenses"),
        F.regexp_replace(s["rest"], r["ids"], F.lit("")).alias("rest")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of every document: (doc_id, licenses, sentence_ids, unknown).

    ``docs`` needs doc_id and text; other columns are ignored.  licenses is sorted and
    without repeats, sentence_ids lists the known sentences in order, and unknown those
    that no rule took.  An exception that a tag adds to a licence is listed like one.  A text
    with reserved rights and no licence is proprietary.  All three are empty for a text
    without a licence, and for NULL.
    """
    known = F.when(F.col("text").rlike(HINT), sentence_ids(one_spelling(F.col("text")))).otherwise(F.array().cast("array<string>"))
    found = docs.select("doc_id", known.alias("sentence_ids"))
    ruled = found.withColumn("r", F.when(F.size("sentence_ids") > 0, _apply_rules(F.col("sentence_ids"))))
    empty = F.array().cast("array<string>")
    reserved = (F.size("r.licenses") == 0) & F.array_contains("sentence_ids", RESERVED)
    licenses = F.when(reserved, F.array(F.lit("proprietary"))).otherwise(F.array_sort(F.array_distinct("r.licenses")))
    return ruled.select("doc_id", F.coalesce(licenses, empty).alias("licenses"), "sentence_ids",
                        F.coalesce(F.filter(F.split("r.rest", " "), lambda i: i != ""), empty).alias("unknown"))
