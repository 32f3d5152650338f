"""Spelling variants of a corpus's words, found by pivotal bigrams.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Such a change breaks at most one of two bigrams that share no
character, so each word chooses two disjoint rare ones as pivots and looks for
them among other words' rarest bigrams, at the places that one change allows.
Of two near words, the one whose third-rarest bigram is rarer (or as rare)
surely finds the other so. Pairs found are verified by their edit distance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclemarket.operators.groups import materialize

LEAST_LENGTH = 5
LEAST_SEEN = 3
# A form is seen at least so many times as often as its variant.
FORM_RATIO = 2
# One in so many words of a document loses a character.
SLIP_EVERY = 97
# Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 400_000
# Bigrams whose rarest two disjoint ones survive any single change.
PREFIX_GRAMS = 3

_RUN = re.compile(rf"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            lowered = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")
            seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for run, n in Counter(_RUN.findall(lowered)).items():
                mark = zlib.crc32(run.encode(), seed)
                if mark % SLIP_EVERY == 0:
                    at = mark % len(run)
                    run = run[:at] + run[at + 1 :]
                counts[run] += n
            if len(counts) >= COUNTED_WORDS:
                yield passed_on()
    yield passed_on()


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``documents`` (``doc_id``,
    ``text``), for words of five characters or more that occur three times.

    A word is a run of A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z. A
    document's runs whose CRC-32, after its id and a colon, is divisible by
    ``SLIP_EVERY`` lose one character, at the CRC-32 modulo their length: a
    steady share of slips that spelling correction can be measured by.
    """
    partial = documents.select("doc_id", "text").mapInArrow(_count_runs, "word string, n long")
    counted = partial.groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= LEAST_SEEN) & (F.char_length("word") >= LEAST_LENGTH))


def choose_pivots(word: str, seen: dict[str, tuple[int, int]]) -> tuple[int, list[tuple[int, int]], list[int]]:
    """The rank of the word's third-rarest bigram; its bigrams of that rank or
    rarer, as rank and position; and which two of them are the pivots.

    ``seen`` has each bigram's rank, the rarest first, and number of words.
    The pivots are the pair without a shared character that the fewest words
    hold, found by going through the positions once with the best first half
    that ends before each.
    """
    grams = [seen[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(rank for rank, _ in grams)[PREFIX_GRAMS - 1]
    prefix = [(rank, at) for at, (rank, _) in enumerate(grams) if rank <= last]
    best, halves, ended = (float("inf"), 0, 0), (float("inf"), 0), 0
    for k, (_, at) in enumerate(prefix):
        while prefix[ended][1] <= at - 2:
            halves = min(halves, (grams[prefix[ended][1]][1], ended))
            ended += 1
        best = min(best, (halves[0] + grams[at][1], halves[1], k))
    return last, prefix, list(best[1:])


def _grams(seen: dict[str, tuple[int, int]]):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("gram", pa.int32()), ("at", pa.int32())])
        for batch in batches:
            last, prefixes, pivots, letters = [], [], [], []
            for word in batch.column("word").to_pylist():
                rank, prefix, chosen = choose_pivots(word, seen)
                places = [{"gram": gram, "at": at} for gram, at in prefix]
                last.append(rank), prefixes.append(places), pivots.append([places[k] for k in chosen])
                letters.append(sum(1 << k for k in {ord(x) % 63 for x in word}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(last, pa.int32()), pa.array(letters, pa.int64()), pa.array(prefixes, pa.list_(place)), pa.array(pivots, pa.list_(place))],
                ["word", "n", "last", "letters", "prefix", "pivots"],
            )

    return choose


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words of ``words`` (different ``word``, ``n``), once
    each: ``a``, ``n_a``, ``b``, ``n_b``."""
    each = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram")
    # At most 90 * 90 bigrams, as words have 90 different letters.
    grams = words.select("word", each).distinct().groupBy("gram").count().orderBy("count", "gram").collect()
    chosen = materialize(
        words.mapInArrow(
            _grams({gram: (rank, n) for rank, (gram, n) in enumerate(grams)}),
            "word string, n long, last int, letters long, prefix array<struct<gram int, at int>>, pivots array<struct<gram int, at int>>",
        ),
        "spelling-grams",
    ).withColumn("length", F.char_length("word"))
    # Where one change can leave a pivot: in place, or moved by one with what follows it.
    moves = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(moved).alias("moved")) for longer, moved in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))])
    probes = chosen.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("last").alias("last_a"), F.col("letters").alias("letters_a"), "length", F.explode("pivots").alias("p")).select(
        "a", "n_a", "last_a", "letters_a", "length", "p", F.explode(moves).alias("m")
    ).select("a", "n_a", "last_a", "letters_a", F.col("p.gram").alias("gram"), (F.col("p.at") + F.col("m.moved")).alias("at"), (F.col("length") + F.col("m.longer")).alias("length"))
    index = chosen.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("last").alias("last_b"), F.col("letters").alias("letters_b"), "length", F.explode("prefix").alias("p")).select(
        "b", "n_b", "last_b", "letters_b", "length", "p.gram", "p.at"
    )
    p, i = probes.alias("p"), index.alias("i")
    same_place = (F.col("p.gram") == F.col("i.gram")) & (F.col("p.at") == F.col("i.at")) & (F.col("p.length") == F.col("i.length"))
    rarer = (F.col("last_a") < F.col("last_b")) | ((F.col("last_a") == F.col("last_b")) & (F.col("a") < F.col("b")))
    # A change adds and removes one letter at most; this spares most distances.
    alike = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2
    near = F.levenshtein("a", "b", 1) == 1
    return p.join(i.hint("merge"), same_place & rarer & alike & near).select("a", "n_a", "b", "n_b").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``. A form is seen
    twice as often as its variant, so chains are short and never close."""
    now = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = materialize(now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if step.where("moved").isEmpty():
            return now
        now = step.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each of ``words`` (different ``word``, ``n``): ``word``, ``n``,
    ``n_near`` (near words), ``form`` (the near word with the largest count, the
    first in code-point order if several have it, provided that it is at least
    twice the word's; else null), ``form_n`` and ``root`` (the end of the chain
    of forms; the word itself if it has none)."""
    words = materialize(words.select("word", "n"), "spelling-words")
    pairs = materialize(near_words(words), "spelling-pairs")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    nearest = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), "b")).alias("most"))
    judged = words.join(nearest, "word", "left").withColumn("form_n", -F.col("most.less"))
    judged = materialize(
        judged.withColumn("form_n", F.when(F.col("form_n") >= FORM_RATIO * F.col("n"), F.col("form_n")))
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("form_n").isNotNull(), F.col("most.b")).alias("form"), "form_n"),
        "spelling-forms",
    )
    roots = _follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
