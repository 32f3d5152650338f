"""License statements in texts, found by ordered signature rules.

A rule is a pattern over a text's words with a keyword and a priority. Only
rules whose keyword occurs are tried. Where detections overlap, one that lies
within another gives way; of two over the same words, the rule that comes
first holds. A license named without a version gives way to its versions.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclemarket.llm.expressions import let, match_spans

# Words are runs of ASCII letters and digits and of all other characters
# beyond ASCII; A-Z count as a-z.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The characters that NOT_WORD leaves; a list of them is matched four times as
# fast as the negation of the others.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Phrases whose places are counted, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _gnu(name: str, version: str) -> str:
    """Names of a version of a GNU license, also as its standard notice and
    "version 2 of the license" put it."""
    published = "( as published by the free software foundation)?( either)?"
    return f"(gnu )?({name}){published}( version| v)? ?{version}|version {version}( or later| or any later version)? of the (gnu )?({name})"


GPL = "gpl|general public license( gpl)?"
LGPL = "lgpl|(lesser|library) general public license( lgpl)?"
AGPL = "agpl|affero general public license( agpl)?"

# Licenses: label, names as they are written (patterns over single-spaced
# lower-case words), and a word that every one of the names has.
LICENSES = [
    ("mit", "mit|expat", "mit|expat"),
    ("apache-2", "apache( software)?( license)?( version)? 2( 0)?", "apache"),
    ("apache-1.1", "apache( software)?( license)?( version)? 1 1", "apache"),
    ("agpl-3", _gnu(AGPL, "3( 0)?"), "agpl|affero"),
    ("lgpl-2", _gnu(LGPL, "2( 0)?"), "lgpl|general"),
    ("lgpl-2.1", _gnu(LGPL, "2 1"), "lgpl|general"),
    ("lgpl-3", _gnu(LGPL, "3( 0)?"), "lgpl|general"),
    ("gpl-1", _gnu(GPL, "1( 0)?"), "gpl|general"),
    ("gpl-2", _gnu(GPL, "2( 0)?"), "gpl|general"),
    ("gpl-3", _gnu(GPL, "3( 0)?"), "gpl|general"),
    ("gfdl-1.3", "(gnu )?(gfdl|free documentation license)( version| v)? ?1 3", "gfdl|documentation"),
    ("mpl-1.1", "(mpl|mozilla public license)( version| v)? ?1 1", "mpl|mozilla"),
    ("mpl-2", "(mpl|mozilla public license)( version| v)? ?2( 0)?", "mpl|mozilla"),
    ("epl-1", "(epl|eclipse public license)( version| v)? ?1( 0)?", "epl|eclipse"),
    ("epl-2", "(epl|eclipse public license)( version| v)? ?2( 0)?", "epl|eclipse"),
    ("cddl-1", "(cddl|common development and distribution license)( version| v)? ?1( [01])?", "cddl|distribution"),
    ("eupl-1.2", "(eupl|european union public licen[cs]e)( version| v)? ?1 2", "eupl|european"),
    ("bsd-2", "(simplified|freebsd|2 clause|two clause) bsd|bsd (2|two) clause", "bsd"),
    ("bsd-3", "(new|revised|modified|3 clause|three clause) bsd|bsd (3|three) clause", "bsd"),
    ("bsd-4", "(original|old|4 clause|four clause) bsd|bsd (4|four) clause", "bsd"),
    ("0bsd", "0bsd|zero clause bsd", "bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib( libpng)?", "zlib"),
    ("bsl-1", "boost software license( version)? 1( 0)?", "boost"),
    ("artistic-2", "artistic license( version)? 2( 0)?", "artistic"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "(sil )?open font license( version)? 1 1", "font"),
    ("odbl-1", "(odbl|open database license)( version| v)? ?1( 0)?", "odbl|database"),
    ("cc0", "cc0|cc zero|creative commons zero", "cc0|zero"),
    ("cc-by", "cc by|creative commons attribution", "cc|creative"),
    ("cc-by-sa", "cc by sa|creative commons attribution share ?alike", "cc|creative"),
    ("cc-by-nd", "cc by nd|creative commons attribution no ?deriv(ative|ate)?s", "cc|creative"),
    ("cc-by-nc", "cc by nc|creative commons attribution non ?commercial", "cc|creative"),
    ("cc-by-nc-sa", "cc by nc sa|creative commons attribution non ?commercial share ?alike", "cc|creative"),
    ("cc-by-nc-nd", "cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative|ate)?s", "cc|creative"),
    ("busl-1.1", "busl( 1 1)?|business source license( version| v)?( ?1 1)?", "busl|business"),
    ("sspl-1", "sspl( v?1)?|server side public license( version| v)?( ?1)?", "sspl|server"),
    ("elastic-2", "elv2|elastic license( version| v)?( ?2( 0)?)?", "elv2|elastic"),
    ("openssl", "openssl", "openssl"),
    ("openrail", "((bigscience|creativeml) )?(bloom )?open ?rail( ?[ms])?( license)?", "openrail|rail"),
    ("public-domain", "public domain", "domain"),
    ("all-rights-reserved", "all rights reserved", "reserved"),
    ("proprietary", "(proprietary|commercial) licen[cs]e", "proprietary|commercial"),
]
# Licenses named without a version or number of clauses.
UNVERSIONED = [
    ("apache", "apache( software)?", "apache"),
    ("agpl", f"(gnu )?({AGPL})", "agpl|affero"),
    ("lgpl", f"(gnu )?({LGPL})", "lgpl|general"),
    ("gpl", f"(gnu )?({GPL})", "gpl|general"),
    ("gfdl", "(gnu )?(gfdl|free documentation license)", "gfdl|documentation"),
    ("mpl", "mpl|mozilla public license", "mpl|mozilla"),
    ("epl", "epl|eclipse public license", "epl|eclipse"),
    ("cddl", "cddl|common development and distribution license", "cddl|distribution"),
    ("eupl", "eupl|european union public licen[cs]e", "eupl|european"),
    ("bsd", "bsd", "bsd"),
]

# The licenses' own words, their notices and addresses.
_MIT = "permission is hereby granted free of charge"
_ISC = "permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted"
_BSD = "redistributions? and use in source and binary forms"
_ENDORSE = "endorse or promote products derived from this software"
TEXTS = [
    ("mit", f"{_MIT}( to any person obtaining a copy( of this software( and associated documentation files)?)?)?", "permission"),
    ("bsl-1", f"{_MIT} to any person or organi[sz]ation obtaining a copy of the software and accompanying documentation", "permission"),
    ("ofl-1.1", f"{_MIT} to any person obtaining a copy of the font software", "permission"),
    ("unicode", f"{_MIT} to any person obtaining a copy of (the unicode )?data files", "permission"),
    ("isc", f"{_ISC}( provided that the above copyright notice)?", "permission"),
    ("0bsd", f"{_ISC} the software is provided as is", "permission"),
    ("hpnd", "permission to use copy modify (and )?(distribute|distribute and sell) this software and its documentation for any purpose", "permission"),
    ("zlib", "permission is granted to anyone to use this software for any purpose", "permission"),
    ("gfdl", "permission is granted to copy distribute and or modify this document", "permission"),
    ("bsd", f"{_BSD}( with or without modification)?( are permitted)?", "redistribution"),
    # Each number of clauses by the words that only it has: the second clause
    # comes right before the disclaimer, the last one is on endorsement, and
    # one on advertising comes before that.
    ("bsd-2", "materials provided with the distribution this software is provided", "distribution"),
    ("bsd-3", f"(may|must)( not)? be used to {_ENDORSE}", "endorse"),
    ("bsd-4", f"all advertising materials mentioning .*?{_ENDORSE}", "endorse"),
    ("unlicense", "free and unencumbered software released into the public domain", "domain"),
    ("public-domain", "(released|placed|dedicated|put|donated|given) (in|into|to|in to) the public domain", "domain"),
    ("public-domain", "(is|are) (hereby |now )?(in|part of) the public domain", "domain"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document", "verbatim"),
    ("apache-2", "apache( software)? license( version| v)? ?2( 0)?", "apache"),
    ("apache-2", "apache org licenses license 2 0", "apache"),
    ("apache-1.1", "apache( software)? license( version| v)? ?1 1", "apache"),
    ("mit", "opensource org licenses? mit( license)?", "opensource"),
    ("bsd", "opensource org licenses? bsd license", "opensource"),
    ("bsd-2", "opensource org licenses? bsd 2 clause", "opensource"),
    ("bsd-3", "opensource org licenses? bsd 3 clause", "opensource"),
    ("gpl", "gnu org (copyleft|licenses) gpl", "gpl"),
    ("gpl-2", "gnu org licenses (old licenses )?gpl 2 0", "gpl"),
    ("gpl-3", "gnu org licenses gpl 3 0", "gpl"),
    ("lgpl-2.1", "gnu org licenses (old licenses )?lgpl 2 1", "lgpl"),
    ("lgpl-3", "gnu org licenses lgpl 3 0", "lgpl"),
    ("agpl-3", "gnu org licenses agpl 3 0", "agpl"),
    ("mpl-2", "mozilla org (en us )?mpl 2 0", "mozilla"),
    ("epl-1", "eclipse org legal epl v10", "eclipse"),
    ("epl-2", "eclipse org legal epl (2 0|v20)", "eclipse"),
    ("cc0", "creativecommons org publicdomain zero", "creativecommons"),
    ("cc-by", "creativecommons org licenses by", "creativecommons"),
    ("cc-by-sa", "creativecommons org licenses by sa", "creativecommons"),
    ("cc-by-nd", "creativecommons org licenses by nd", "creativecommons"),
    ("cc-by-nc", "creativecommons org licenses by nc", "creativecommons"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa", "creativecommons"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd", "creativecommons"),
    ("ms-pl", "microsoft public license|ms pl", "microsoft|ms pl"),
    ("ms-rl", "microsoft reciprocal license", "microsoft"),
    ("psf-2", "(python software foundation|psf) license( agreement)?( version 2)?", "python|psf"),
    ("perl", "(under the )?same terms as perl( itself)?", "perl"),
]

# How a license is stated around its name, the surest first, with the weight
# that a detection gives the score.
STATEMENTS = [
    ("spdx license identifier {0}( only| or later)?", 1.0),
    ("(re)?licen[cs]ed under (the )?(terms of )?(the )?(either )?(an? )?({0})", 1.0),
    ("(re)?(released|distributed|published|available|provided|made available) under (the )?(terms of )?(the )?(an? )?({0})", 0.95),
    ("(governed by|subject to|covered by|in accordance with|terms of|conditions of) (the )?({0})", 0.85),
    ("(see|read|copy of|under) (the )?({0}) licen[cs]e", 0.8),
    ("licen[cs]e (is )?(the )?({0})", 0.8),
    ("under (the )?terms of (the )?(an? )?({0})", 0.75),
    ("(code|software|library|package|project|program|module|files?|sources?) (is|are|comes?|falls?) under (the )?({0})", 0.75),
    ("dual licen[cs]ed [^ ]+( [^ ]+){{0,6}} ({0})", 0.7),
    ("({0}) licen[cs]e", 0.6),
]
# Names that state a license without any words around them.
PLAIN = {
    *("agpl", "agpl-3", "lgpl", "lgpl-2", "lgpl-2.1", "lgpl-3", "gpl", "gpl-1", "gpl-2", "gpl-3", "gfdl", "gfdl-1.3", "mpl", "mpl-1.1", "mpl-2"),
    *("busl-1.1", "sspl-1", "elastic-2", "openrail"),
    *("cc0", "cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd", "all-rights-reserved", "unlicense", "wtfpl"),
}
# Keywords of names that need the word license or have an end to their word, so
# that they alone are no reason to read a text.
WITH_LICENSE = {"cc", "isc", "mit", "general", "font", "zero", "business", "server", "elastic", "rail"}


def rules() -> list[tuple[str, list[str], str, int, float]]:
    """Label, keywords, pattern, priority and weight of every rule. A text
    that matches the pattern has one of the keywords."""
    named = LICENSES + UNVERSIONED
    found = [(label, keyword.split("|"), f" ({text})(?= )", 0, 1.0) for label, text, keyword in TEXTS]
    for rank, (statement, weight) in enumerate(STATEMENTS, 1):
        for label, name, keyword in named:
            found.append((label, keyword.split("|"), f" {statement.format(f'({name})')}(?= )", rank, weight))
    for label, name, keyword in named:
        if label in PLAIN:
            found.append((label, keyword.split("|"), f" ({name})(?= )", len(STATEMENTS) + 1, 0.5))
    return found


def _rule_table() -> Column:
    # One constant: an expression for each rule would take long to plan.
    names = ("label", "keywords", "pattern", "priority", "weight")
    table = json.dumps([dict(zip(names, rule, strict=True)) for rule in rules()])
    return F.from_json(F.lit(table), "array<struct<label string, keywords array<string>, pattern string, priority int, weight double>>")


def _phrase_places(words: Column, phrase: str) -> Column:
    """Starts of the phrase in the array of words."""
    first, *others = phrase.split()
    holds = F.lit(True)
    starts = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.get(words, i) == first)
    return F.filter(
        starts,
        lambda i: reduce(lambda so_far, part: so_far & F.coalesce(F.get(words, i + part[0]) == part[1], F.lit(False)), enumerate(others, 1), holds),
    )


def _places_in(phrase: str) -> Column:
    return let(F.col("words"), lambda words: _phrase_places(words, phrase))


def _detections(spaced: Column) -> Column:
    """Places of all rules that match, in the order of suppression: by start,
    the longest and then the surest first. Each keyword is looked for once,
    however many rules have it."""
    keywords = sorted({word for _, words, *_ in rules() for word in words})
    present = F.filter(F.array(*[F.lit(word) for word in keywords]), lambda k: F.contains(spaced, k))
    table = let(present, lambda present: F.filter(_rule_table(), lambda r: F.arrays_overlap(r["keywords"], present)))
    order = lambda r: F.transform(
        match_spans(spaced, r["pattern"]),
        lambda m: F.struct(
            m["start"].alias("start"), (-m["end"]).alias("back"), r["priority"].alias("priority"), r["label"].alias("label"), r["weight"].alias("weight")
        ),
    )
    return F.sort_array(F.flatten(F.transform(F.filter(table, lambda r: F.rlike(spaced, r["pattern"])), order)))


def _standing(detections: Column) -> Column:
    """Labels and highest weight of the detections that lie within no other."""
    first = F.struct(F.lit(0).cast("long").alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("weight"))
    return F.aggregate(
        detections,
        first,
        lambda a, d: F.when(-d["back"] <= a["reach"], a).otherwise(
            F.struct(
                (-d["back"]).alias("reach"),
                F.array_union(a["labels"], F.array(d["label"])).alias("labels"),
                F.greatest(a["weight"], d["weight"]).alias("weight"),
            )
        ),
    )


def _without_families(labels: Column) -> Column:
    """``labels`` without the unversioned ones of which a version is there."""
    families = [label for label, *_ in UNVERSIONED]
    return let(labels, lambda all_: F.filter(all_, lambda x: ~(x.isin(families) & F.exists(all_, lambda y: F.startswith(y, F.concat(x, F.lit("-")))))))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (``doc_id``, ``text``): ``n_words``,
    ``n_base`` (places of the counted phrases), ``first_word`` and
    ``last_word`` (the first and last of those places, words counted from 0),
    ``base_labels`` and ``labels`` (of the phrases, and with the rules';
    distinct, sorted, comma-joined) and ``score`` (the surest statement's
    weight; 1 for a counted phrase, 0 if there is none).

    Null and empty texts have no words. Repeated rows give repeated results;
    other columns are ignored. Most texts hold none of the words that license
    statements need, and cost one search.
    """
    text = F.coalesce("text", F.lit(""))
    keywords = sorted({word for _, _, keyword in LICENSES + TEXTS for word in keyword.split("|")} - WITH_LICENSE)
    # Tried only where a word begins, which saves most of the search.
    gate = rf"(?i)(?<![a-z0-9])(?:licen[cs]e|(?:cc|isc|mit)(?![a-z0-9])|0bsd|{'|'.join(keywords)})"
    worded = documents.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    lower = F.translate(F.regexp_replace("text", NOT_WORD, " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = worded.withColumn("words", F.when(F.col("text").rlike(gate), F.filter(F.split(lower, " "), lambda w: w != "")).otherwise(none))
    spaced = words.select("doc_id", "n_words", "words", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("spaced"))

    no_places = F.array().cast("array<int>")
    columns = {
        f"places_{k}": F.when(F.contains("spaced", F.lit(f" {phrase} ")), _places_in(phrase)).otherwise(no_places)
        for k, phrase in enumerate(PHRASES)
    }
    nothing = F.struct(F.lit(0).cast("long").alias("reach"), none.alias("labels"), F.lit(0.0).alias("weight"))
    columns["standing"] = F.when(F.size("words") > 0, let(F.col("spaced"), lambda spaced: _standing(_detections(spaced)))).otherwise(nothing)
    found = spaced.withColumns(columns)
    places = [F.col(f"places_{k}") for k in range(len(PHRASES))]
    base = F.array_compact(F.array(*[F.when(F.size(p) > 0, F.lit(label)) for p, label in zip(places, PHRASES.values(), strict=True)]))
    every = F.concat(*places)
    return found.select(
        "doc_id",
        "n_words",
        sum((F.size(p) for p in places[1:]), F.size(places[0])).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(_without_families(F.array_union(base, F.col("standing.labels")))), ",").alias("labels"),
        F.when(F.size(every) > 0, F.lit(1.0)).otherwise(F.col("standing.weight")).alias("score"),
    )
