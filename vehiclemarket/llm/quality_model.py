"""A text classifier on supervised subword embeddings.

Every word is hashed whole and by its character n-grams, each hash has a
learned vector, and a text is the mean of its vectors. A softmax layer turns
that mean into the share of each of two classes. Vectors and layer are learned
together by stochastic gradient descent in numpy, from a bounded sample.

Once learned, the layer is linear in the vectors, so scoring needs only one
number for each hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket.llm.wordsets import mix64, word_hashes
from vehiclemarket.operators.groups import materialize

# Different texts to learn from, at most, and the longest of them in
# characters: together they bound what is gathered on one machine.
SAMPLE_TEXTS = 4_000
SAMPLE_LENGTH = 30_000
BUCKETS = 1 << 18
DIMENSIONS = 16
SHORTEST_GRAM, LONGEST_GRAM = 2, 4
# Texts shown to the model, whether different or again and again.
STEPS = 16_000
RATE = 0.5
SLICE = 1 << 20  # characters hashed at a time

_ODD = np.uint64(0x9E3779B97F4A7C15)
_REPEATED = 0  # the bucket of a word that repeats the one before it
_REPEAT_SHARE = 16  # it counts as much as a word's n-grams do together


def _gram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of a text's characters. A space stands for a
    word's end, so n-grams with one inside belong to no word."""
    for at in range(0, len(codes), SLICE):
        piece = codes[at : at + SLICE + LONGEST_GRAM - 1].astype(np.uint64)
        space = piece == 32
        value, whole = piece, ~space
        for n in range(2, LONGEST_GRAM + 1):
            starts = min(SLICE, len(piece) - n + 1)
            if starts <= 0:
                return
            value = value[:starts] * _ODD + piece[n - 1 : n - 1 + starts]
            inside = np.ones(starts, bool) if n == 2 else whole[:starts] & ~space[n - 2 : n - 2 + starts]
            whole = inside
            if n >= SHORTEST_GRAM:
                kept = inside & ~(space[:starts] & space[n - 1 : n - 1 + starts]) if n == 2 else inside
                yield (mix64(value[kept] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64)


def text_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of a whole text, in several arrays: one for each word
    (A-Z as a-z), for each word equal to the one before it, and for each run
    of two to four characters of a word, its ends included."""
    text = text or ""
    words = word_hashes(text.encode("utf-8", "surrogatepass"))
    if len(words) == 0:
        return
    yield (words % np.uint64(BUCKETS)).astype(np.int64)
    yield np.full(_REPEAT_SHARE * int((words[1:] == words[:-1]).sum()), _REPEATED)
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    yield from _gram_buckets(np.where((codes >= 9) & (codes <= 13), np.uint32(32), codes))


def _sample_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(np.concatenate([np.zeros(0, np.int64), *text_buckets(x.as_py())]), return_counts=True) for x in batch.column("text")]
        buckets, counts = (pa.array([x[k].astype(np.int32) for x in found], pa.list_(pa.int32())) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column("name"), batch.column("label"), buckets, counts], ["name", "label", "buckets", "counts"])


class TextModel:
    """What each bucket adds to the log-odds of class 1, and their constant part."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        """The probability of class 1."""
        total, size = 0.0, 0
        for buckets in text_buckets(text):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            size += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(size, 1), -500, 500))))


def fit(samples: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 1) -> TextModel:
    """Learn from ``samples``: label (0 or 1), different buckets and their counts."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    rounds = -(-STEPS // len(samples)) if samples else 0
    order = np.concatenate([np.zeros(0, np.int64), *[rng.permutation(len(samples)) for _ in range(rounds)]])[:STEPS]
    for done, k in enumerate(order):
        label, buckets, counts = samples[k]
        rate = np.float32(RATE * (1 - done / STEPS))
        share = (counts / max(counts.sum(), 1)).astype(np.float32)
        mean = share @ vectors[buckets]
        odds = layer @ mean + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        back = error @ layer
        layer -= rate * np.outer(error, mean)
        bias -= rate * error
        # A long text's shares are tiny; with their roots its vectors still learn.
        vectors[buckets] -= rate * np.outer(np.sqrt(share), back)
    return TextModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame) -> TextModel:
    """Learn from ``documents`` (``doc_id``, ``text``) with a ``label`` of 0
    or 1 in ``labels`` (``doc_id``, ``label``).

    Of the different texts of at most ``SAMPLE_LENGTH`` characters, the
    ``SAMPLE_TEXTS`` with the lowest hashes are learned from, or all if there are
    fewer. A text with both labels counts once for each. Rows with a null id,
    text or label are left out. With nothing to learn from, every score is 0.5.
    """
    usable = documents.where((F.col("doc_id").isNotNull()) & (F.char_length("text") <= SAMPLE_LENGTH)).select("doc_id", F.xxhash64("text").alias("name"))
    judged = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    named = usable.join(judged, "doc_id").groupBy("name", "label").agg(F.min("doc_id").alias("doc_id"))
    chosen = materialize(named.orderBy("name", "label").limit(SAMPLE_TEXTS), "quality-sample")
    texts = documents.select("doc_id", "text").withColumn("name", F.xxhash64("text")).join(F.broadcast(chosen), ["doc_id", "name"])
    found = texts.dropDuplicates(["name", "label"]).mapInArrow(_sample_buckets, "name long, label int, buckets array<int>, counts array<int>").toArrow()
    rows = sorted(zip(*(found.column(k).to_pylist() for k in ("name", "label")), range(found.num_rows), strict=True))
    lists = [found.column(k).combine_chunks() for k in ("buckets", "counts")]
    return fit([(label, *(x[k].values.to_numpy() for x in lists)) for _, label, k in rows])


def predict(documents: DataFrame, model: TextModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``documents`` with ``score``, the probability
    that the whole ``text`` is of class 1. Null texts, and texts without a word,
    get the score of no evidence: the constant part alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text.as_py()) for text in batch.column(batch.num_columns - 1)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*keep, "score"])

    read = documents.select(*keep, F.col("text").alias("scored text"))
    return read.mapInArrow(score, documents.select(*keep).schema.add("score", "double"))
