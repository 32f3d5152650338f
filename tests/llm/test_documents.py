"""Operators on documents against plain Python, over small rows made up for
the tests: nulls, empty and repeated texts, ties, and very long texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vehiclemarket.llm import language_id, license_scan, quality_rules, secret_scan, source_mix, token_files
from vehiclemarket.llm.near_dedup import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string"


def _texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 8))) for _ in range(400)]
    base = [rng.choices(words, k=rng.randint(30, 300)) for _ in range(40)]
    out: list[str | None] = [" ".join(w) for w in base]
    for w in base[:15]:  # copies with a few words changed
        for changes in (1, 4, 12):
            copy = list(w)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    out += [out[0], out[0].upper(), None, "", " \t\n", "one two", "One  two", "été à  la mer \n\n fin", "<|endoftext|> x", "a\x00b \x1c c"]
    out += ["same line here\n" * 30, " ".join(rng.choices(words, k=15_000)), "x" * 50_000]
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i, t, [None, "b", "a", "é"][i % 4], "en") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("n_words", F.lit("clashing")).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return path, lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_near_duplicates_equal_all_pairs(documents, rows, nothing):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = []
    for i, j in combinations(sets, 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
            links.append((i, j))
    least = {i: i for i in sets}
    for _ in range(20):
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in sets}
    assert near_duplicates(nothing).count() == 0


def test_quality_measures(documents, rows, nothing):
    want = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(runs)
        covered = {k + d for k, run in enumerate(runs) if counts[run] > 1 for d in range(8)}
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
    ledger = quality_rules.ledger(documents)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert got == want
    kept = quality_rules.apply_policy(ledger, "v1").where("kept").count()
    assert kept == sum(n >= 20 and 100 * repeated <= 30 * n for n, *_, repeated in want.values())
    few = quality_rules.ablation(ledger, "v1").where("rule = 'few_words'").first()
    assert few.n_failed == few.n_only == sum(n < 20 for n, *_ in want.values())
    assert quality_rules.ledger(nothing).count() == 0


def test_token_files_round_trip(spark, documents, rows, nothing):
    path, encode = _tokenizer("word_bpe_49k.json")
    folder = token_files.token_folder(spark)
    files = token_files.write_token_files(documents, path, 1, folder)
    got = [tuple(r) for r in token_files.read_token_files(files, folder).orderBy("doc_id").collect()]
    want, start = [], 0
    for i, text, *_ in rows:
        ids = np.array([*encode(text), 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    empty = token_files.token_folder(spark)
    assert token_files.read_token_files(token_files.write_token_files(nothing, path, 1, empty), empty).count() == 0


@pytest.mark.parametrize("most", [255, 256, 65_535, 65_536, 2**24, 2**32 - 1])
def test_ranks_of_every_width(most):
    for n in (0, 1, 3, 4, 5, 1001):
        ranks = np.random.default_rng(n).integers(0, most, n, np.uint32, endpoint=True)
        assert (token_files.unpack_ranks(*token_files.pack_ranks(ranks), n) == ranks).all()


def test_licenses(spark, nothing):
    texts = {
        "Released under the MIT License, or under the  mit-license.": (2, 1, 6, "mit", "mit"),
        "Apache License, Version 2.0; CC BY-NC-SA 4.0": (2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc,cc-by-nc-sa"),
        "SPDX-License-Identifier: GPL-3.0-only": (0, None, None, "", "gpl-3"),
        "under the mit licensé": (0, None, None, "", ""),
        "no statement here": (0, None, None, "", ""),
        "": (0, None, None, "", ""),
        None: (0, None, None, "", ""),
    }
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.scan_licenses(frame).collect()}
    assert got[3][:4] == (0, None, None, "")
    del got[3]
    assert got == {i: want for i, want in enumerate(texts.values()) if i != 3}
    assert license_scan.scan_licenses(nothing).count() == 0


def test_license_names_in_ordinary_sentences(spark):
    labels = {
        "She studied under MIT professors.": "",
        "The site runs under Apache 2.4 on Linux.": "",
        "It compiles under BSD and Linux.": "",
        "We encrypt with OpenSSL, served by rail.": "",
        "This code is under MIT.": "mit",
        "Use is under the terms of the Apache 2.0 license.": "apache-2",
        "Business Source License 1.1": "busl-1.1",
        "Covered by the Server Side Public License, version 1.": "sspl-1",
        "Licensed under the Elastic License 2.0": "elastic-2",
        "Distributed under the OpenSSL license.": "openssl",
        "The weights have a CreativeML Open RAIL-M license.": "openrail",
    }
    frame = spark.createDataFrame([*enumerate(labels)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame).collect()}
    assert {text: got[i] for i, text in enumerate(labels)} == labels


def test_counted_license_phrases_equal_plain_search(spark):
    rng = random.Random(9)
    parts = ["under", "the", "MIT", "license", "Apache", "License,", "version", "2", "cc-by-nc", "CC", "by", "nc", "é", "1x"]
    texts = [rng.choice((" ", "\n- ")).join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(80)]
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))
        places = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    got = license_scan.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == want


def test_license_texts_and_notices(spark):
    granted = "Permission is hereby granted, free of charge, to any person"
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    bsd = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
 *    disclaimer in the documentation and/or other materials provided with the distribution.
"""
    neither = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software."
    advertising = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: made by us.\n"
    provided = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    gnu = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version. See the GNU {0} for more details."""
    texts = {
        "Permission is hereby granted, free of charge": "mit",
        f"{granted} obtaining a copy of this software and associated documentation files (the \"Software\")": "mit",
        f"{granted} or organization obtaining a copy of the software and accompanying documentation": "bsl-1",
        f"{fee}, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        f"{fee}.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"": "0bsd",
        "Redistribution and use in source and binary forms": "bsd",
        bsd + provided: "bsd-2",
        f"{bsd} 3. {neither}{provided}": "bsd-3",
        f"{bsd}{advertising} 4. {neither}{provided}": "bsd-4",
        gnu.format("General Public License", "3"): "gpl-3",
        gnu.format("General Public License", "2"): "gpl-2",
        gnu.format("Lesser General Public License", "2.1"): "lgpl-2.1",
        gnu.format("Affero General Public License", "3"): "agpl-3",
        "It comes with the GNU GPL.": "gpl",
        "It has a BSD license.": "bsd",
        "Distributed under the 3-clause BSD license.": "bsd-3",
        "This file was released into the public domain.": "public-domain",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Licensed under the Apache License, Version 2.0": "apache-2",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "With her permission, redistribution of land began in the domain.": "",
    }
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame).collect()}
    assert {t: got[i] for i, t in enumerate(texts)} == texts


def test_secrets_and_redaction(spark, nothing):
    """The credentials are made up for the test."""
    key = "AKIA" + "Q7" * 8
    hexadecimal = "0123456789abcdef" * 2
    texts = [
        f"é password = 'abc123' and {key}.",
        f"token: {hexadecimal}",
        "passwd:token:abcdefg",
        "password=short secret=abcde",
        "",
        None,
    ]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = secret_scan.scan_secrets(frame, ["doc_id", "text"]).withColumn("clean", secret_scan.redact(F.col("text"), F.col("secrets")))
    got = {r.doc_id: ([(s.start, secret_scan.KINDS[s.kind], s.end) for s in r.secrets], r.clean) for r in found.collect()}
    assert got == {
        0: ([(2, "assign", 20), (26, "access", 46)], "é [secret]' and [secret]."),
        1: ([(0, "assign", 39), (7, "hex", 39)], "[secret]"),
        2: ([], texts[2]),
        3: ([], texts[3].replace("password=short ", "password=short ")),
        4: ([], ""),
        5: ([], None),
    }
    assert secret_scan.scan_secrets(nothing, ["doc_id"]).count() == 0


def test_random_strings_are_told_from_names(spark):
    """The random strings are made up for the test."""
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [f"x {''.join(rng.choices(letters, k=n))} y" for n in (24, 40, 64) for _ in range(100)]
    names = ["annual-report-of-the-regional-office-2024", "section_2_introduction_to_the_method"] * 50
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts + names)], "doc_id long, text string")
    got = {r.doc_id: len(r.secrets) for r in secret_scan.scan_secrets(frame, ["doc_id"]).collect()}
    assert sum(got[i] for i in range(300)) >= 270
    assert sum(got[i] for i in range(300, 400)) == 0


def test_copies_of_a_string_set_no_threshold(spark):
    schema = "length_class int, name long, p double"
    spread = [(5, i, (i + 0.5) / 100) for i in range(100)]
    texts = [(5, 1000 + i, 0.02 + i / 4500) for i in range(900)]
    thresholds = lambda rows: secret_scan.length_thresholds(spark.createDataFrame(rows, schema))[5]
    assert thresholds(spread + [(5, 100, 0.45)] * 1000) == secret_scan.LEAST_P
    assert 0.2 <= thresholds(spread + texts) == thresholds(spread + texts + [(5, 100, 0.95)] * 1000)
    # A few random strings are found alone and among many texts.
    assert thresholds([(5, 1, 0.3)]) <= 0.05 and thresholds([(5, i, 0.1 + i / 10) for i in range(4)]) <= 0.05
    assert 0.2 <= thresholds([*texts, (5, 1, 0.4)]) <= 0.4


def test_long_strings_are_random_in_part(spark):
    """The random strings are made up for the test."""
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda n: "".join(rng.choices(letters, k=n))
    words = "-".join(["chapter", "of", "the", "annual", "report", "2024"] * 40)[:1024]
    texts = [key(512) + words, "A1" * 256 + key(600), key(5000), words, key(530)]
    frame = spark.createDataFrame([(i, f"é {t} y") for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [(s.start - 2, s.end - 2) for s in r.secrets] for r in secret_scan.scan_secrets(frame, ["doc_id"]).collect()}
    assert got == {0: [(0, 512)], 1: [(512, 1112)], 2: [(0, 5000)], 3: [], 4: [(0, 530)]}


def test_mix_comes_near_its_targets(documents, rows, nothing):
    mixed = source_mix.taken_words(documents).toPandas().set_index("doc_id")
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert mixed["size"].to_dict() == sizes
    assert (mixed.taken <= 3 * mixed["size"]).all()
    names, total = ["a", "b", "é", None], sum(sizes.values())
    by_source = {n: sum(sizes[i] for i, _, s, _ in rows if s == n) for n in names}
    weights, targets, left = dict(zip(names, (5, 2, 1, 5), strict=True)), {}, total
    while len(targets) < 4:
        share = {n: left * weights[n] / sum(weights[m] for m in names if m not in targets) for n in names if n not in targets}
        over = {n: 3 * by_source[n] for n in share if share[n] > 3 * by_source[n]}
        targets |= over or share
        left = total - sum(targets.values())
    for i, _, source, _ in rows:
        assert mixed.target[i] == pytest.approx(targets[source])
    for n in names:
        taken = sum(mixed.taken[i] for i, _, s, _ in rows if s == n)
        assert abs(taken - targets[n]) <= 2 * source_mix.BLOCK_WORDS
    assert source_mix.taken_words(nothing).count() == 0


def test_documents_with_null_and_shared_ids_stay(spark):
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("aeilnorst", k=6)) for _ in range(50)) for _ in range(12)]
    ids = [None, None, None, 1, 1, 1, 2, 3, 4, 5, 6, 7]
    rows = [(i, t, "a", "en") for i, t in zip(ids, texts, strict=True)]
    frame = spark.createDataFrame([*rows, (None, texts[0], "a", "en"), (8, texts[7], "a", "en")], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, frame, "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    # The only source is taken once, so every word is.
    mixed = source_mix.mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(w for r in mixed for w in r.text.split()) == sorted(w for t in texts for w in t.split())
    assert sum(len(r.text.split()) for r in mixed if r.doc_id is None) == 150


def test_languages_of_held_out_documents(spark, sf001, nothing):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 1
    trees = language_id.train(documents.where(~held_out))
    got = language_id.predict(documents.where(held_out & F.col("lang").isNotNull()), trees, ["lang"])
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right >= 0.97
    odd = spark.createDataFrame([(None,), ("",), ("123 ...",), ("x" * 3_000_000,)], "text string")
    assert [r.lang_pred == "und" for r in language_id.predict(odd, trees, []).collect()] == [True, True, True, False]
    assert language_id.predict(odd, language_id.train(nothing), []).where("lang_pred = 'und' and score = 0").count() == 4


def test_copies_count_once_in_a_language(spark):
    copied = ["the cat and the hat", "a dog in the fog", "one fox on a box"]
    rows = [("en", copied[i % 3]) for i in range(6000)] + [("de", f"der hut und die katze {i}") for i in range(1000, 1300)]
    trees = language_id.train(spark.createDataFrame(rows, "lang string, text string"), 10)
    assert trees.languages == ["de", "en"]
    # A text has as many runs as bytes.
    assert [trees.counts[trees.of_language == k].sum() for k in (0, 1)] == [10 * len("der hut und die katze 1000"), sum(map(len, copied))]


def test_sure_predictions_replace_labels(spark):
    english, german = "the cat and the hat sat on the mat ", "der hut und die katze auf der matte "
    rows = [(i, f"{t * 5}{i}", "a", lang) for i in range(100) for t, lang in ((english, "en"), (german, "de"))]
    odd = [(1000, german * 6, "a", "en"), (1001, english * 6, "a", None), (1002, "kissa ja hattu", "a", "fi"), (1003, "123", "a", "en"), (1004, None, "a", "en")]
    # Only the held-out third has a text in the third language.
    held = next(i for i in range(2000, 2100) if zlib.crc32(str(i).encode()) % 3 == 1)
    odd[2] = (held, *odd[2][1:])
    got = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows + odd, SCHEMA), "")
    assert {r.doc_id: r.lang for r in got.where("doc_id >= 1000").collect()} == {1000: "de", 1001: "en", held: "fi"}


def test_code_lengths_are_those_of_a_probability(spark):
    frame = spark.createDataFrame([("en", "the cat and the hat " * 20), ("de", "der hut und die katze " * 20)], "lang string, text string")
    trees = language_id.train(frame)
    symbol, size, _, costs = trees._tables
    shares = np.exp2(-costs.astype(float)).reshape(-1, size, 2) * np.bincount(symbol, minlength=size)[None, :, None]
    assert shares.sum(axis=1) == pytest.approx(1, abs=1e-4)
