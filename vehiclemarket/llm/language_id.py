"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. In a context,
a byte seen there is coded by its share; any other costs an escape and is
coded in the next shorter context, where bytes that the longer one holds are
left out. The counts are frozen after training, so the code length of a text
is a sum of fixed costs. The language that codes a text in the fewest bits is
the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vehiclemarket.operators.groups import materialize

# Different texts to learn from, in each language, at most. Whole texts are used.
SAMPLE_TEXTS = 400
# Three-byte contexts seen less often in the sample are left to shorter ones.
LEAST_SEEN = 2
MOST_SYMBOLS = 160
SLICE = 1 << 20
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_START = b"\n\n\n"


def _bytes_of(text: str) -> np.ndarray:
    return _LOWER[np.frombuffer(_START + text.encode("utf-8", "surrogatepass"), np.uint8)]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every run of four bytes, by language."""
    for batch in batches:
        by_language: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            data = _bytes_of(text).astype(np.uint32)
            by_language.setdefault(lang, []).append(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:])
        for lang, parts in by_language.items():
            runs, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs)), pa.array(runs.astype(np.int64)), pa.array(counts)], ["lang", "run", "n"])


class ContextTrees:
    """Costs in bits of every byte in every context, for each language."""

    def __init__(self, languages: list[str], of_language: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> None:
        self.languages, self.of_language, self.runs, self.counts = languages, of_language, runs, counts

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("languages", "of_language", "runs", "counts")}

    @cached_property
    def _tables(self) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
        """The symbol of each byte, the number of symbols, the node of each
        three symbols, and the cost of each symbol after each node."""
        places = [self.runs >> shift & 255 for shift in (24, 16, 8, 0)]
        seen = np.bincount(places[3], self.counts, 256)
        common = np.argsort(-seen, kind="stable")[: min(MOST_SYMBOLS, int((seen > 0).sum()))]
        symbol = np.zeros(256, np.int64)  # 0 stands for every other byte
        symbol[common] = np.arange(1, len(common) + 1)
        size = len(common) + 1
        a, b, c, d = (symbol[p] for p in places)
        triples, pairs = (a * size + b) * size + c, b * size + c
        often = np.bincount(triples, self.counts, size**3)
        of_pair = np.flatnonzero(np.bincount(pairs, minlength=size**2))
        of_triple = np.flatnonzero(often >= LEAST_SEEN)

        node = np.tile(np.arange(size), size**2).astype(np.int32)
        pair_node = np.arange(size**2, dtype=np.int32) % size
        pair_node[of_pair] = size + np.arange(len(of_pair))
        node = np.tile(pair_node, size)
        node[of_triple] = size + len(of_pair) + np.arange(len(of_triple))
        triple_row = np.full(size**3, -1, np.int64)
        triple_row[of_triple] = np.arange(len(of_triple))

        costs = np.empty((size + len(of_pair) + len(of_triple), size, len(self.languages)), np.float32)
        bytes_of_symbol = np.bincount(symbol, minlength=size)
        for k in range(len(self.languages)):
            own = self.of_language == k
            weight, symbols = self.counts[own], d[own]
            table = lambda rows, n, keep=slice(None), weight=weight, symbols=symbols: np.bincount(
                rows[keep] * size + symbols[keep], weight[keep], n * size
            ).reshape(n, size)
            shortest = _escaping(table(np.zeros_like(symbols), 1), np.ones((1, size)) * bytes_of_symbol / 256)
            single = _escaping(table(c[own], size), np.broadcast_to(shortest, (size, size)))
            pair_row = np.searchsorted(of_pair, pairs[own])
            double = _escaping(table(pair_row, len(of_pair)), single[of_pair % size])
            rows = triple_row[triples[own]]
            below = double[np.searchsorted(of_pair, of_triple % size**2)]
            triple = _escaping(table(rows, len(of_triple), rows >= 0), below)
            # A symbol for several bytes costs as much as one of them.
            costs[:, :, k] = -np.log2(np.concatenate([single, double, triple]) / np.maximum(bytes_of_symbol, 1))
        return symbol, size, node, costs.reshape(-1, len(self.languages))

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the text."""
        symbol, size, node, costs = self._tables
        data, bits = _bytes_of(text), np.zeros(len(self.languages))
        for at in range(0, len(data) - 3, SLICE):
            s = symbol[data[at : at + SLICE + 3]]
            nodes = node[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
            bits += costs.take(nodes * np.int64(size) + s[3:], axis=0).sum(axis=0, dtype=np.float64)
        return bits


def _escaping(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of symbols by context (rows): seen ones by their counts,
    with as many escapes as there are different ones; the escapes' share is
    spread over the others as the shorter context has them."""
    total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    others = np.where(counts > 0, 0, shorter)
    rest = others.sum(axis=1, keepdims=True)
    escape = np.where(rest > 0, np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0), 0.0)
    return np.where(counts > 0, (1 - escape) * counts / np.maximum(total, 1), escape * others / np.where(rest > 0, rest, 1))


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ContextTrees:
    """Context trees from ``labelled`` (``text``, ``lang``), rows without
    either left out. Of each language's different texts, the ``sample_texts``
    with the lowest hashes are used, or all if there are fewer, each once; the
    model's size is bounded by theirs."""
    usable = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("name"))
    different = materialize(usable.select("lang", "name").distinct(), "language-texts")
    # One row for each language.
    sizes = {row["lang"]: row["count"] for row in different.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], *(np.zeros(0, np.int64) for _ in range(3)))
    # Hashes are spread evenly: the lowest are surely within this share of
    # their range, so that few are left to rank.
    shares = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, (2 * sample_texts + 50) / n))])
    low = different.where(F.col("name") / F.lit(2.0**64) + 0.5 <= F.try_element_at(shares, F.col("lang")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("name"))
    lowest = low.withColumn("rank", rank).where(F.col("rank") <= sample_texts).select("lang", "name")
    chosen = usable.join(F.broadcast(lowest), ["lang", "name"]).dropDuplicates(["lang", "name"]).select("text", "lang")
    runs = chosen.mapInArrow(_count_runs, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    runs = runs.sort_values(["lang", "run"])
    languages = sorted(runs["lang"].unique())
    return ContextTrees(languages, runs["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(np.int64), runs["run"].to_numpy(np.int64), runs["n"].to_numpy(np.float64))


def predict(documents: DataFrame, trees: ContextTrees, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``documents`` with ``lang_pred``, the language
    predicted from the whole ``text``, and ``score``, its share of the
    probability that all languages give the text.

    Null texts, texts without a letter, and all texts if there was nothing to
    learn from, are ``und`` with a score of 0. Repeated rows give repeated
    results; of languages with equal code lengths the first by name holds.
    """
    model = documents.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = model.value
        for batch in batches:
            languages, scores = [], []
            for value in batch.column("text"):
                text = value.as_py()
                if not trees.languages or text is None or not any(map(str.isalpha, text)):
                    languages.append(UNKNOWN), scores.append(0.0)
                    continue
                bits = trees.code_lengths(text)
                best = int(bits.argmin())
                languages.append(trees.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            columns = [batch.column(name) for name in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*keep, "lang_pred", "score"])

    read = documents.select(*dict.fromkeys([*keep, "text"]))
    schema = documents.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return read.mapInArrow(score, schema)
