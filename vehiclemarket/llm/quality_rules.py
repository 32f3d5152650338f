"""Quality rules as a ledger of bits.

Every rule is evaluated once for each document. The ledger stores what was
measured and one bit for each rule that failed. A policy is a named set of
rules: applying one, or asking what a rule alone removes, reads the ledger's
bits and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclemarket.llm.expressions import let, total

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8

# The rules in the order of their bits: a rule keeps its bit for ever, and new
# ones are added at the end. Each is a condition on the measures that fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
}

# What counts as failing, by version. The first two rules are in every one.
POLICIES = {
    "v1": ("few_words", "repeated_passages"),
    "v2": ("few_words", "repeated_passages", "word_length", "symbols", "repeated_lines"),
}


def rule_bits(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in names)


def _window_keys(words: Column, n: Column) -> Column:
    """For each run of eight words, its hash and place in one long, sorted."""
    places = F.sequence(F.lit(0), n - WINDOW_WORDS)
    room = F.lit(2**62).cast("long")
    key = lambda i: F.pmod(F.xxhash64(F.slice(words, i + 1, F.lit(WINDOW_WORDS))), (room / n).cast("long")) * n + i
    return F.when(n > WINDOW_WORDS, F.sort_array(F.transform(places, key))).otherwise(F.array().cast("array<long>"))


def _repeated_places(keys: Column, words: Column, n: Column) -> Column:
    """Places of the runs that equal another one, in ascending order."""
    run = lambda key: F.slice(words, (key % n).cast("int") + 1, F.lit(WINDOW_WORDS))
    same = lambda x, other: F.coalesce((x - x % n == other - other % n) & (run(x) == run(other)), F.lit(False))
    found = F.filter(keys, lambda x, i: same(x, F.get(keys, i + 1)) | same(x, F.get(keys, i - 1)))
    return F.sort_array(F.transform(found, lambda x: x % n))


def _repeated_words(words: Column) -> Column:
    """Words in runs that equal another one. Each array is bound once: an
    expression within a lambda is otherwise computed for every element."""
    n, width = F.size(words).cast("long"), F.lit(WINDOW_WORDS).cast("long")
    reach = lambda places: F.transform(places, lambda x, i: F.least(width, F.coalesce(F.get(places, i + 1) - x, width)))
    return let(_window_keys(words, n), lambda keys: let(_repeated_places(keys, words, n), lambda places: total(reach(places))))


def ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measures and ``failed``, the bits of failed rules, for
    each row of ``documents`` (``doc_id``, ``text``).

    Measures: ``n_words``; ``word_chars``, characters in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_lines``, lines with a word;
    ``n_dup_lines``, those equal to an earlier one; ``n_repeat_words``, words
    in runs of eight that occur twice or more in the text. Null and empty
    texts measure 0 everywhere. Repeated rows give repeated results; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        "doc_id",
        "words",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    measured = counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", let(F.col("words"), _repeated_words).alias("n_repeat_words")
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def apply_policy(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: none of the policy's rules failed."""
    return ledger_rows.withColumn("kept", F.col("failed").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0)


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that
    only it removes, which would come back without it."""
    every = rule_bits(POLICIES[policy])
    counts = []
    for name in POLICIES[policy]:
        bit = rule_bits((name,))
        fails = F.col("failed").bitwiseAND(F.lit(bit)) != 0
        alone = F.col("failed").bitwiseAND(F.lit(every)) == bit
        counts.append(F.struct(F.lit(name).alias("rule"), F.count_if(fails).alias("n_failed"), F.count_if(alone).alias("n_only")))
    return ledger_rows.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
