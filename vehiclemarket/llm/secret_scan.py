"""Secrets in texts: known forms, and strings that look random.

Keys and passwords are random, words and identifiers are not. Strings that
could be secrets go through three tests of randomness over the alphabet that
they seem to be encoded in: even use of the alphabet, runs above and below its
middle, and correlation of neighbouring characters. A random string gets any
combined p-value equally often; text gets low ones. The threshold for each
range of lengths is the lowest above which the corpus's own p-values show too
few strings in excess of an even spread: short strings, whose tests tell
little, need a higher value than long ones. Copies of a string count once.
Long strings are tested in pieces, as they can be random in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclemarket.llm.expressions import let, match_spans, total
from vehiclemarket.operators.groups import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
# One pattern that every text with any of the above, or a candidate, matches.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Pieces in which a string is tested. The last is no shorter than a candidate.
PIECE = 512
PIECES = rf".{{{PIECE}}}(?=.{{20}})|.+"

# Alphabets by the encoding they belong to, the narrowest first. Digits,
# capitals and small letters stand in the order of their codes.
DIGITS, CAPITALS, SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = [
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", "234567" + CAPITALS),
    ("^[0-9A-Z]+$", DIGITS + CAPITALS),
    ("^[0-9a-z]+$", DIGITS + SMALL),
    ("^[0-9A-Za-z]+$", DIGITS + CAPITALS + SMALL),
]
BASE64 = "+/-_" + DIGITS + CAPITALS + SMALL

FALSE_SHARE = 0.05
# A random string falls below this as seldom as its p-value says.
LEAST_P = 0.01
STEPS = 50


def _normal_below(z: Column) -> Column:
    """Share of a normal distribution below ``z``, to four digits."""
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), 1.5976 * z + 0.070566 * z * z * z))))


def _two_sided(z: Column) -> Column:
    return 2 * _normal_below(-F.abs(z))


def randomness(value: Column) -> Column:
    """Combined p-value of the three tests: evenly spread over 0 to 1 for
    random strings of one encoding, near 0 for text."""
    alphabet = F.lit(BASE64)
    for pattern, letters in reversed(ALPHABETS):
        alphabet = F.when(F.rlike(value, F.lit(pattern)), F.lit(letters)).otherwise(alphabet)

    def tests(codes: Column, size: Column) -> Column:
        n = F.size(codes).cast("double")
        squares = F.aggregate(
            F.array_distinct(codes), F.lit(0.0), lambda a, c: a + F.pow(F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0))
        )
        free = size - 1.0
        # Wilson and Hilferty's cube root makes the statistic normal.
        uneven = (F.pow((size / n * squares - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        following = lambda i: F.coalesce(F.get(codes, i + 1), F.get(codes, F.lit(0)))
        changes = total(
            F.transform(codes, lambda x, i: F.when((x * 2 < size) != (following(i) * 2 < size), 1).otherwise(0).cast("long"))
        ).cast("double")
        runs = (changes - n / 2) / (F.sqrt(n) / 2)
        middle, spread = free / 2, (size * size - 1) / 12
        products = F.aggregate(F.transform(codes, lambda x, i: (x - middle) * (following(i) - middle)), F.lit(0.0), lambda a, x: a + x)
        serial = products / (spread * F.sqrt(n))
        least = F.least(1 - _normal_below(uneven), _two_sided(runs), _two_sided(serial))
        return 1 - F.pow(1 - F.least(F.lit(1.0), least), F.lit(3.0))

    return let(
        alphabet,
        lambda letters: let(
            F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: (F.position(c, letters) - 1).cast("double")),
            lambda codes: tests(codes, F.char_length(letters).cast("double")),
        ),
    )


def _length_class(value: Column) -> Column:
    """Ranges of lengths that double: 20-31, 32-63, 64-127 and so on."""
    return F.floor(F.log2(F.char_length(value))).cast("int")


def _tested_pieces(match: Column) -> Column:
    """The pieces of a match, in order, with their p-values."""
    return F.transform(
        F.regexp_extract_all(match["value"], F.lit(PIECES), F.lit(0)),
        lambda piece, i: F.struct(
            (match["start"] + i * PIECE).alias("start"),
            (match["start"] + i * PIECE + F.char_length(piece)).alias("end"),
            _length_class(piece).alias("length_class"),
            F.xxhash64(piece).alias("name"),
            randomness(piece).alias("p"),
        ),
    )


def _random_pieces(pieces: Column, by_class: Column) -> Column:
    """Those of a string's pieces that are random. Once one of them passes its
    threshold, the others need only what random strings seldom miss, all
    pieces taken together, so that a long key is found to its end."""
    passes = F.exists(pieces, lambda t: t["p"] >= F.try_element_at(by_class, t["length_class"]))
    return F.when(passes, F.filter(pieces, lambda t: t["p"] * F.size(pieces) >= LEAST_P)).otherwise(F.slice(pieces, 1, 0))


def _joined(pieces: Column) -> Column:
    """``pieces``, in order, with those that touch made one."""
    starts = F.filter(pieces, lambda t, i: ~F.get(pieces, i - 1)["end"].eqNullSafe(t["start"]))
    ends = F.filter(pieces, lambda t, i: ~F.get(pieces, i + 1)["start"].eqNullSafe(t["end"]))
    return let(ends, lambda ends: F.transform(starts, lambda t, i: F.struct(t["start"].alias("start"), F.get(ends, i)["end"].alias("end"))))


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def length_thresholds(candidates: DataFrame) -> dict[int, float]:
    """For each range of lengths in ``candidates`` (``length_class``, ``name``,
    equal for equal strings only, and ``p``), the lowest p-value above which no
    more than ``FALSE_SHARE`` of the different strings are in excess of an even
    spread, judged by the upper half; at least ``LEAST_P``.

    Fewer strings than ``STEPS`` show no spread: there, any string passes that
    isn't among the least random ``FALSE_SHARE`` of random strings."""
    different = candidates.select("length_class", "name", "p").distinct()
    step = F.least(F.floor(F.col("p") * STEPS), F.lit(STEPS - 1)).cast("int")
    counts: dict[int, list[int]] = {}
    # At most STEPS rows for each doubling of the length.
    for row in different.groupBy("length_class", step.alias("step")).count().collect():
        counts.setdefault(row["length_class"], [0] * STEPS)[row["step"]] = row["count"]
    found = {}
    for length_class, steps in counts.items():
        # One more than seen, as a few random strings can all lie in the lower half.
        random_in_step = (sum(steps[STEPS // 2 :]) + 1) / (STEPS - STEPS // 2)
        above, found[length_class] = 0, FALSE_SHARE if sum(steps) < STEPS else 1.0
        for k in reversed(range(STEPS)):
            above += steps[k]
            if above and above - random_in_step * (STEPS - k) <= FALSE_SHARE * above:
                found[length_class] = min(found[length_class], max(LEAST_P, k / STEPS))
    return found


def _known_and_tested(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``secrets`` of the known kinds and ``tested``,
    the pieces of each other candidate with their p-values."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    assigned = F.filter(match_spans(text, F.lit(ASSIGN), 2), lambda m: F.char_length(m["value"]) >= ASSIGN_LEAST)
    known = F.concat(
        F.when(text.rlike(ASSIGN), _spans("assign", assigned)).otherwise(none),
        F.when(text.rlike(ACCESS), _spans("access", match_spans(text, F.lit(ACCESS)))).otherwise(none),
        F.when(text.rlike(HEX), _spans("hex", match_spans(text, F.lit(HEX)))).otherwise(none),
    )
    mixed = lambda m: F.rlike(m["value"], F.lit("[0-9]")) & F.rlike(m["value"], F.lit("[A-Za-z]"))
    candidates = F.when(text.rlike(CANDIDATE), F.filter(match_spans(text, F.lit(CANDIDATE)), mixed))
    scanned = documents.select(*keep, F.sort_array(known).alias("secrets"), candidates.alias("candidates"))
    free = F.filter("candidates", lambda m: ~F.exists("secrets", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    tested = F.transform(free, _tested_pieces)
    return scanned.select(*keep, "secrets", F.when(F.size("candidates") > 0, tested).alias("tested"))


def scan_secrets(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``documents`` with ``secrets``, found in its
    column ``text``: an array of ``start``, ``kind`` (its place in ``KINDS``)
    and ``end``, in characters, end exclusive, sorted. Null and empty texts
    have none; repeated rows give repeated results.

    ``assign`` is a value given to a password, token or key, ``access`` an
    access key id, ``hex`` a long hexadecimal string; matches of one kind
    don't overlap. ``random`` are other strings of 20 characters or more, with
    letters and digits, that pass the tests of randomness and touch no span of
    the first three kinds; of strings beyond ``PIECE`` characters, the random
    pieces.
    """
    found = materialize(_known_and_tested(documents, keep), "secrets")
    thresholds = length_thresholds(found.where("tested is not null").select(F.explode("tested").alias("pieces")).select(F.inline("pieces")))
    if not thresholds:
        return found.drop("tested")
    by_class = F.create_map(*[F.lit(x) for pair in sorted(thresholds.items()) for x in pair])
    random = F.flatten(F.transform("tested", lambda pieces: let(_random_pieces(pieces, by_class), _joined)))
    spans = F.coalesce(_spans("random", random), F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    return found.select(*keep, F.sort_array(F.concat("secrets", spans)).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of each secret. What overlapping spans
    cover together is replaced once; a null text stays null."""

    def pieces(covered: Column) -> Column:
        upto = lambda i: F.coalesce(F.get(covered, i)["start"], F.char_length(text).cast("long"))
        between = F.transform(covered, lambda s, i: F.concat(F.lit(mark), F.substring(text, (s["end"] + 1).cast("int"), (upto(i + 1) - s["end"]).cast("int"))))
        return F.concat(F.substring(text, F.lit(1), upto(F.lit(0)).cast("int")), F.array_join(between, ""))

    first = F.array().cast("array<struct<start:bigint,end:bigint>>")
    last = lambda a: F.get(a, F.size(a) - 1)
    merged = F.aggregate(
        secrets,
        first,
        lambda a, s: F.when(
            (F.size(a) > 0) & (last(a)["end"] > s["start"]),
            F.concat(
                F.slice(a, F.lit(1), F.greatest(F.size(a) - 1, F.lit(0))),
                F.array(F.struct(last(a)["start"].alias("start"), F.greatest(last(a)["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(a, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))),
    )
    return F.when(F.size(secrets) > 0, let(merged, pieces)).otherwise(text)
