"""Ranked search, spelling variants and the quality classifier against plain
Python, over rows made up for the tests: nulls, empty, repeated and very long
texts, ties, and columns with clashing names."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vehiclemarket.llm import lexical_search, quality_model, spelling

LOWER = {c: c + 32 for c in range(65, 91)}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string"
# The other columns that the jobs make for themselves.
CLASHING = ("n", "terms", "score", "rank", "word", "label", "item_id", "name")


def _with_clashing(df):
    return df.withColumns({name: F.lit("kept apart") for name in CLASHING})


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("aeilnrst", k=rng.randint(1, 6))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=range(1, 151), k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " \n.;", "Été ÉTÉ été 3rd-rate", "a\x00b", texts[0], texts[0].upper(), " ".join(rng.choices(words, k=40_000)), "x" * 100_000]
    return [*enumerate(texts), (None, texts[1]), (7, texts[7])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return _with_clashing(spark.createDataFrame(rows, SCHEMA)).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return _with_clashing(spark.createDataFrame([], SCHEMA))


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.mark.parametrize("pass_bytes", [lexical_search.PASS_BYTES, 2_000])
def test_search_ranks_as_scoring_every_document_does(spark, documents, rows, nothing, monkeypatch, pass_bytes):
    monkeypatch.setattr(lexical_search, "PASS_BYTES", pass_bytes)
    items = [(k, text) for k, (_, text) in enumerate(rows[:60:3])]
    items += [(100, None), (101, "notaword"), (102, ""), (103, "été"), (104, " ".join(text for _, text in rows[:25])), (None, rows[9][1]), (0, "a tie"), (0, None)]
    texts = defaultdict(set)
    for item, text in items:
        texts[item].update(_terms(text))
    counted = [(i, Counter(_terms(text))) for i, text in rows]
    n_documents, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    want = set()
    for item, terms in texts.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_documents // length
            weigh = lambda term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[term] + 1)))
            score = sum(weigh(term) * (10**9 * c[term] // (1000 * c[term] + 8 * m)) for term in terms if c[term])
            if score > 0:
                scores.append((-score, i is None, i))
        want |= {(item, k, i, -score) for k, (score, _, i) in enumerate(sorted(scores)[:10], 1)}
    found = lexical_search.search(documents, spark.createDataFrame(items, "item_id long, text string").withColumn("query", F.lit(1)))
    assert {tuple(r) for r in found.collect()} == want
    assert lexical_search.search(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.search(documents, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(11)
    words = {"aaaaa", "aaaaaa", "aaaaab", "baaaa", "ababab", "bababa", "abababa", "éàéàé", "éàéàà", "x" * 3000, "x" * 3001}
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(5, 12)))
        at = rng.randrange(len(word))
        words |= {word, word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1 :], word[::-1]}
    counts = {word: rng.choice((3, 6, 6, 12, 24, 50)) for word in words}
    near = {a: {b for b in words if a != b and _near(a, b)} for a in words}
    form = {}
    for word in words:
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    found = spelling.spelling_variants(spark.createDataFrame([*counts.items()], "word string, n long").withColumn("length", F.lit(0)))
    assert {tuple(r) for r in found.collect()} == want
    assert max(Counter(root(w) for w in words).values()) > 5 and any(form.get(f) for f in form.values())


def test_counted_words(documents, rows, nothing, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 50)
    want = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            mark = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            want[run[: mark % len(run)] + run[mark % len(run) + 1 :] if mark % 97 == 0 else run] += 1
    got = {r.word: r.n for r in spelling.count_words(documents).collect()}
    assert got == {word: n for word, n in want.items() if len(word) >= 5 and n >= 3}
    assert spelling.spelling_variants(spelling.count_words(nothing)).count() == 0


def test_quality_of_unseen_texts(spark, nothing):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeilnorst", k=rng.randint(2, 8)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(rng.randint(20, 80))]
        good = int(i % 4 > 0)
        rows.append((i, " ".join(words if good else [w + "$$" for w in words]), good))
    odd = [(900, None, None), (901, "", 0), (902, "word", None), (903, rows[5][1], 1), (None, rows[1][1], 0), (904, "é" * 2_000_000, None), (905, rows[5][1], None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, label int").repartition(3).cache()
    labels, texts = table.select("doc_id", "label"), _with_clashing(table.select("doc_id", "text"))
    model = quality_model.train(texts.where("doc_id % 5 > 0"), labels)
    found = {r.doc_id: (r.name, r.score) for r in quality_model.predict(texts, model, ["doc_id", "name"]).collect()}
    assert len(found) == len(rows) + len(odd) and all(name == "kept apart" and 0 <= score <= 1 for name, score in found.values())
    assert all((found[i][1] >= 0.5) == good for i, _, good in rows if i % 5 == 0)
    assert found[900] == found[901] and found[903] == found[905] == found[5]
    unlearned = quality_model.train(nothing, labels)
    assert [r.score for r in quality_model.predict(texts.where("doc_id = 1"), unlearned, ["doc_id"]).collect()] == [0.5]
    assert quality_model.predict(nothing, model, ["doc_id"]).count() == 0


@pytest.mark.parametrize("text", ["a", "ab c", " x\tyz\n\n", "éé é", "abcdefg hijk lmno"])
def test_character_runs_in_slices(monkeypatch, text):
    whole = np.sort(np.concatenate([*quality_model.text_buckets(text)]))
    runs = [f" {word} "[i : i + n] for word in text.split() for n in (2, 3, 4) for i in range(len(word) + 3 - n)]
    assert len(whole) == len(text.split()) + len(runs)
    monkeypatch.setattr(quality_model, "SLICE", 3)
    assert (np.sort(np.concatenate([*quality_model.text_buckets(text)])) == whole).all()
