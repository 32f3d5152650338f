"""Mixing sources to target weights, in blocks of words.

Each source's texts are laid end to end and cut into blocks of equal length.
A source fills as many slots of the mix as its target asks for. Each slot goes
to a random output shard, so the shards' counts are multinomial while every
source's total is exact, and takes the block that a pseudorandom permutation of
the source's block numbers gives it. A source with more slots than blocks
starts a new pass over all its blocks, so no block is used more often than
another by more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclemarket.operators.groups import materialize, with_row_keys

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 65_536
# Slots that one task makes.
TASK_SLOTS = 131_072
# Documents of a source whose places one task sums up.
RUN_DOCUMENTS = 10_000


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row for each ``source`` of ``sized`` (``source``, ``size``), by
    code point and null last: ``source_no`` (from 0), ``source_size`` and
    ``target``. Sources weigh ``weights`` in turn and share the sum of all
    sizes. None gets more than ``most_repeats`` times its size; what that
    leaves goes to the others by weight.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name) - 1)
    weighed = sources.withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights))
    ).withColumn("most", (most_repeats * F.col("source_size")).cast("double"))
    # In ascending order of the level that fills a source, those before the
    # first that the remaining level doesn't fill are full.
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    open_level = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))
    level = F.min(open_level).over(everything)["level"]
    return levels.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))).select(
        "source", "source_no", "source_size", "target"
    )


def lay_out(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``doc_id``, ``size`` (words; 0 for null and empty texts), the source's
    ``source_no``, ``source_size`` and ``target``, and ``first``, the words of
    the source before the document. Repeated rows are laid out one by one."""
    sized = materialize(
        documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes"
    )
    runs = max(1, sized.count() // RUN_DOCUMENTS)
    targets = materialize(source_targets(sized, weights), "mix-targets")
    numbered = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target", F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run")
    )
    earlier_runs = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        numbered.groupBy("source_no", "run")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "run", F.coalesce(F.sum("words").over(earlier_runs), F.lit(0)).alias("before"))
    )
    earlier = Window.partitionBy("source_no", "run").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = numbered.withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(starts, ["source_no", "run"])
    return materialize(
        placed.select("doc_id", "size", "source_no", "source_size", "target", (F.col("before") + F.col("within")).alias("first")), "mix-layout"
    )


def _permuted(place: Column, blocks: Column, seed: Column) -> Column:
    """A one-to-one map of the numbers below ``blocks`` onto themselves.

    Numbers below the largest power of two are mixed among themselves, then
    all are turned by a random distance, so that the next round mixes others.
    """
    bits = F.floor(F.log2(blocks.cast("double") + 0.5)).cast("int")
    power = F.call_function("shiftleft", F.lit(1).cast("long"), bits)
    half = F.greatest(F.lit(1), F.ceil(bits / 2).cast("int"))
    for step, odd in enumerate((0x9E3779, 0x85EBCB, 0xC2B2AF)):
        mixed = (place * odd).bitwiseAND(power - 1)
        mixed = mixed.bitwiseXOR(F.call_function("shiftright", mixed, half))
        turned = F.when(place < power, mixed).otherwise(place)
        place = (turned + F.pmod(F.xxhash64(seed, F.lit(step)), blocks)) % blocks
    return place


def mix_slots(layout: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix's slots: ``shard``, ``source_no``, ``slot`` (from 0 within the
    source), ``turn`` (the pass over the source's blocks) and ``block``."""
    sources = layout.where("source_size > 0").select("source_no", "source_size", "target").distinct()
    planned = sources.withColumn("blocks", F.ceil(F.col("source_size") / block_words)).withColumn(
        "slots", F.least(MOST_REPEATS * F.col("blocks"), F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
    )
    shards = planned.agg(F.greatest(F.lit(1), F.ceil(F.sum("slots") / SHARD_SLOTS)).alias("shards"))
    # Runs of slots first, so that a large source's slots come from many tasks.
    # Their number is given, as Spark would merge runs by their own small size.
    tasks = (planned.agg(F.sum("slots")).first()[0] or 0) // TASK_SLOTS + 1
    runs = planned.where("slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), (F.col("slots") - 1).cast("long"), F.lit(8192).cast("long"))))
    slots = (
        runs.repartition(tasks, "source_no", "run")
        .withColumn("slot", F.explode(F.sequence("run", F.least(F.col("run") + 8191, F.col("slots") - 1))))
        .withColumn("turn", F.floor(F.col("slot") / F.col("blocks")))
    )
    seed = F.struct("source_no", "turn")
    return slots.crossJoin(F.broadcast(shards)).select(
        F.pmod(F.xxhash64(F.lit("shard"), "source_no", "slot"), F.col("shards")).alias("shard"),
        "source_no",
        "slot",
        "turn",
        _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), seed).alias("block"),
    )


def mix_pieces(layout: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes from each document: the columns of
    :func:`mix_slots`, the document's ``doc_id`` and ``first`` as in
    ``layout``, and the piece's ``from_word`` (within the document) and
    ``n_words``."""
    within = (
        layout.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("first") + F.col("size") - 1) / block_words))))
        .withColumn("from", F.greatest("first", F.col("block") * block_words))
        .withColumn("upto", F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block_words))
        .select("source_no", "block", "doc_id", "first", (F.col("from") - F.col("first")).alias("from_word"), (F.col("upto") - F.col("from")).alias("n_words"))
    )
    # Slots grow with the corpus, though Spark expects few of them: never broadcast.
    return mix_slots(layout, block_words).hint("merge").join(within, ["source_no", "block"])


def taken_words(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (``doc_id``, ``text``, ``source``):
    ``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and
    ``taken``, the words that the mix takes from it, repeats counted.

    Null and empty texts have no words and none are taken. A null source is a
    source of its own, the last. Repeated rows are mixed one by one.
    """
    layout = lay_out(documents)
    taken = mix_pieces(layout).groupBy("source_no", "first").agg(F.sum("n_words").alias("taken"))
    words = layout.where("size > 0").join(taken, ["source_no", "first"], "left")
    columns = ["doc_id", "size", "source_size", "target"]
    return words.select(*columns, F.coalesce("taken", F.lit(0)).alias("taken")).unionByName(
        layout.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"))
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """``documents`` (``text``, ``source`` and others) as the mix takes them: one row for each run of consecutive words taken in one
    pass, with the document's other columns and that run as ``text``, and
    ``n_chars``, if there, counted anew. Null and empty texts are left out. Ids can be null or shared.
    """
    # The documents' own columns stay in one, so that none can clash.
    packed = documents.select(F.struct(*documents.columns).alias("row"), "text", "source")
    keyed = with_row_keys(packed, "row_key", "mix-rows")
    pieces = mix_pieces(lay_out(keyed.select(F.col("row_key").alias("doc_id"), "text", "source"))).withColumnRenamed("doc_id", "row_key")
    earlier = Window.partitionBy("row_key", "turn").orderBy("from_word").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        pieces.withColumn("run", F.col("from_word") - F.coalesce(F.sum("n_words").over(earlier), F.lit(0)))
        .groupBy("row_key", "turn", "run")
        .agg(F.min("from_word").cast("int").alias("from_word"), F.sum("n_words").cast("int").alias("n_words"))
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("from_word", "n_words")).alias("runs"))  # as many as the text has blocks, three times at most
    )
    worded = keyed.select("row_key", "row").join(runs, "row_key").withColumn("words", F.regexp_extract_all("row.text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0)))
    piece = F.array_join(F.slice("words", F.col("run.from_word") + 1, F.col("run.n_words")), "")
    mixed = worded.withColumn("run", F.explode("runs")).withColumn("text", piece)
    changed = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.char_length("text").cast(documents.schema["n_chars"].dataType)
    return mixed.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in documents.columns])
