"""Near-duplicate vectors, URL lists and connected components against plain
Python, over rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np

from vehiclemarket.llm import embedding_dedup
from vehiclemarket.llm.components import connected_components
from vehiclemarket.llm.embedding_dedup import near_duplicate_vectors
from vehiclemarket.llm.url_lists import filter_captures


def test_components_of_chains_stars_and_loops(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(5, 5), (7, None), (9, 8), (8, 9)]
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 200 for i in range(201, 260)} | {9: 8}


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 32))
    vectors = [c + rng.standard_normal(32) * s for c in centres for s in (0, 0, 0.1, 0.3, 0.45, 0.5)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    least = np.arange(len(unit))
    for _ in range(len(unit)):
        least = np.where(linked, least, len(unit)).min(axis=1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(least[i]), least[i] == i) for i in range(len(unit))}
    assert got == want | {i: (0, i, True) for i in range(len(unit), len(rows))}
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_captures_meet_the_entries_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    changes = [
        ("spam", True, "bad.example", True, day(5)),
        ("spam", True, "bad.example", True, day(6)),  # added again
        ("spam", True, "bad.example", False, day(10)),
        ("licensed", False, "bad.example/open", True, day(1)),
        ("spam", True, None, True, day(1)),
    ]
    captures = [
        (1, "https://www.Bad.example:443/x", day(4)),
        (2, "https://www.bad.example/x", day(5)),
        (3, "https://bad.example/open/a?b#c", day(9)),
        (4, "https://bad.example/x", day(10)),
        (5, "https://notbad.example/", day(7)),
        (6, None, day(7)),
        (7, "no address", day(7)),
        (8, "https://bad.example/", None),
    ]
    columns = "list string, blocks boolean, pattern string, listed boolean, changed_at date"
    frame = spark.createDataFrame(captures, "page_id long, url string, fetched_at date")
    got = {r.page_id: (r.lists, r.blocked) for r in filter_captures(frame, spark.createDataFrame(changes, columns)).collect()}
    assert got == {i: ("", False) for i in (1, 4, 5, 6, 7, 8)} | {2: ("spam", True), 3: ("licensed,spam", False)}


def test_blocks_of_vectors_are_not_shuffled_for_each_block_they_meet(spark):
    rows = [(n, 1, [1.0, float(n)], (1.0 + n * n) ** 0.5) for n in range(4)]
    distinct = spark.createDataFrame(rows, "id long, copies long, embedding array<float>, length double")
    found = embedding_dedup._linked(distinct, 2, len(rows), 0.9)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.a, r.links) for r in found.collect()) == [(1, 1), (2, 2), (3, 1)]
