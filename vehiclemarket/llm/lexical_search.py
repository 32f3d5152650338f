"""Ranked lexical search of many queries over a corpus, by presence masks.

A document's mask for a query tells which of the query's terms it holds. The
documents of a batch are grouped by mask, and a mask's terms bound the score
of its whole group. Groups are scored from the highest bound down, until no
bound left can reach the worst of the best documents found so far. Every task
carries its best documents from batch to batch, so later batches score few.

Scores are integers: a term weighs floor(1000 ln((2N + 2) / (2df + 1))), and a
document's score sums weight * (10^9 tf div (1000 tf + 8m)) over the query's
terms, where m = 10 + 90nN div L grows with its length n against the mean L/N.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vehiclemarket.llm.encoding import small_batches
from vehiclemarket.llm.wordsets import word_hashes
from vehiclemarket.operators.groups import materialize

TOP = 10
# Query text that one pass over the corpus looks for: it bounds the terms that
# every task holds. More queries take more passes.
PASS_BYTES = 8 << 20

# Terms are runs of 0-9, A-Z, a-z and all characters beyond ASCII.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
_LAST_ID = np.iinfo(np.int64).max  # stands for a null id, so that it comes last


def term_hashes(text: str | None) -> np.ndarray:
    """One hash for each term of the text, in order."""
    return word_hashes((text or "").encode("utf-8", "surrogatepass"), _BREAKS)


def _count_terms(vocabulary: np.ndarray):
    """Each document's length in terms, and how often it holds the terms of
    the sorted ``vocabulary``, by their number there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole):
                found = [term_hashes(text.as_py()) for text in batch.column("text")]
                lengths = np.array([len(x) for x in found], np.int64)
                hashes, row = np.concatenate(found), np.repeat(np.arange(len(found)), lengths)
                number = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[number] == hashes
                held, tf = np.unique(row[known] * len(vocabulary) + number[known], return_counts=True)
                offsets = pa.array(np.searchsorted(held, np.arange(len(found) + 1) * len(vocabulary)), pa.int32())
                terms = pa.ListArray.from_arrays(offsets, pa.array(held % len(vocabulary), pa.int32()))
                counts = pa.ListArray.from_arrays(offsets, pa.array(tf, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths), terms, counts], ["doc_id", "n", "terms", "counts"])

    return count


class _Postings:
    """A batch's documents by term, with what each adds to a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int) -> None:
        self.doc_id = batch.column("doc_id").fill_null(_LAST_ID).to_numpy()
        lists = batch.column("terms")
        term, tf = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        m = 10 + 90 * batch.column("n").to_numpy() * documents // max(length, 1)
        adds = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.adds = doc[order], adds[order]
        self.start = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(np.diff(self.start))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.adds, self.start[held])

    def of(self, term: int) -> slice:
        return slice(self.start[term], self.start[term + 1])

    def masks(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that could reach the score ``least``, and which of
        ``terms`` (the lightest first) each holds, as bits."""
        # Documents with none but the lightest terms stay below ``least``.
        light = int(np.searchsorted(np.cumsum(self.most[terms]), least))
        present = np.zeros(len(self.doc_id), bool)
        for term in terms[light:]:
            present[self.doc[self.of(term)]] = True
        found = np.flatnonzero(present)
        place = np.full(len(present), -1)
        place[found] = np.arange(len(found))
        masks = np.zeros((len(found), -(-len(terms) // 64)), np.uint64)
        for bit, term in enumerate(terms):
            at = place[self.doc[self.of(term)]]
            masks[at[at >= 0], bit // 64] |= np.uint64(1 << bit % 64)
        return found, masks

    def scores(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Scores of the sorted ``docs``."""
        out = np.zeros(len(docs), np.int64)
        for term in terms:
            held, adds = self.doc[self.of(term)], self.adds[self.of(term)]
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            out += np.where(held[at] == docs, adds[at], 0)
        return out


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def _search_batch(postings: _Postings, terms: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The best documents of those given (``scores``, ``ids``) and the batch's."""
    terms = terms[postings.most[terms] > 0]
    terms = terms[np.argsort(postings.most[terms], kind="stable")]
    worst = lambda: int(scores[-1]) if len(scores) == top else 1
    if len(terms) == 0 or postings.most[terms].sum() < worst():
        return scores, ids
    docs, masks = postings.masks(terms, worst())
    distinct, group = np.unique(masks, axis=0, return_inverse=True) if masks.shape[1] > 1 else np.unique(masks[:, 0], return_inverse=True)
    distinct, group = distinct.reshape(len(distinct), -1), group.reshape(-1)
    bounds = np.zeros(len(distinct), np.int64)
    for bit, term in enumerate(terms):
        bounds += np.where(distinct[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1), postings.most[term], 0)
    # Groups from the highest bound down, a few at a time and then ever more.
    rank = np.empty(len(bounds), np.int64)
    rank[np.argsort(-bounds, kind="stable")] = np.arange(len(bounds))
    order = np.argsort(rank[group], kind="stable")
    bound = bounds[group[order]]
    done, step = 0, 4 * top
    while done < len(order) and bound[done] >= worst():
        upto = int(np.searchsorted(-bound, -bound[min(done + step, len(order)) - 1], side="right"))
        some = np.sort(docs[order[done:upto]])
        found = postings.scores(some, terms)
        scores, ids = _best(np.concatenate([scores, found[found > 0]]), np.concatenate([ids, postings.doc_id[some[found > 0]]]), top)
        done, step = upto, 4 * step
    return scores, ids


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, length: int, top: int):
    """The best documents of a partition for each of ``queries`` (numbers of terms)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            postings = _Postings(batch, weights, documents, length)
            for k, terms in enumerate(queries):
                best[k] = _search_batch(postings, terms, *best[k], top)
        number = np.repeat(np.arange(len(queries)), np.array([len(scores) for scores, _ in best], np.int64))
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *[x[k] for x in best]]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number, pa.int32()), pa.array(ids, mask=ids == _LAST_ID), pa.array(scores)], ["query", "doc_id", "score"]
        )

    return search


def _search_pass(documents: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """The ranking for as many ``items`` (``item_id``, ``texts``) as every
    task can hold."""
    spark = documents.sparkSession
    rows = items.orderBy("item_id").collect()  # PASS_BYTES of text, about
    of_item = [np.unique(np.concatenate([term_hashes(text) for text in row["texts"]] or [np.zeros(0, np.uint64)])) for row in rows]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *of_item]))
    counted = materialize(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _count_terms(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"
        ),
        "search-terms",
    )
    n_documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    queries = [np.searchsorted(vocabulary, terms) for terms in of_item]
    found = counted.mapInArrow(_search(queries, weights, n_documents, length, top), "query int, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(rows)], items.select(F.lit(0).alias("query"), "item_id").schema)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for each of ``items``
    (``item_id``, ``text``) with a score above 0: ``item_id``, ``rank`` (from
    1, the highest score first, equal ones by ``doc_id``), ``doc_id``, ``score``.

    Texts are read whole. Null texts and texts without a term match nothing and
    don't count as documents; an item without a match has no rows. Rows of
    ``items`` that share an ``item_id`` make one item with the terms of all
    their texts. Repeated documents are ranked one by one; a null ``doc_id``
    comes after others of the same score. Other columns are ignored.
    """
    grouped = materialize(items.groupBy("item_id").agg(F.collect_set("text").alias("texts")), "search-items")
    size = F.aggregate("texts", F.lit(0).cast("long"), lambda a, x: a + F.octet_length(x))
    passes = (grouped.agg(F.sum(size)).first()[0] or 0) // PASS_BYTES + 1
    found = None
    for number in range(passes):
        one = _search_pass(documents, grouped.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number), top)
        found = one if found is None else found.unionByName(one)
    return found
