"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the columns of ``documents``; the last returns packed pieces.
``run`` writes every stage's result to the shared scratch folder, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket.llm import language_id, packing, secret_scan, source_mix
from vehiclemarket.llm.near_dedup import near_duplicates
from vehiclemarket.llm.queries import held_out
from vehiclemarket.operators.groups import materialize, with_row_keys
from vehiclemarket.sources.tables import read_table


# Share of the probability from which a predicted language replaces a label,
# and the fewest characters for that: short texts of names alone look sure too.
SURE = 0.99
LEAST_SURE_LENGTH = 200


def _packed(docs: DataFrame, *read: str) -> DataFrame:
    """The documents as one column ``row``, beside the columns that a stage
    reads, so that its working columns can't clash with theirs."""
    return docs.select(F.struct(*docs.columns).alias("row"), *read)


def _unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    return rows.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with the predicted language where there is no label,
    or where the prediction is sure and the text long enough to tell. Labels of
    languages that no text could be learned from stay, as they can't be predicted.

    Rejected are only documents without language: null texts and texts without
    a letter. If there is nothing to learn from, all documents stay."""
    trees = language_id.train(docs.where(~held_out()))
    predicted = language_id.predict(_packed(docs, "text"), trees, ["row"])
    known = predicted.where(F.col("lang_pred") != language_id.UNKNOWN) if trees.languages else predicted
    label, length = F.col("row.lang"), F.char_length("row.text")
    replaced = label.isNull() | (label.isin(trees.languages) & (F.col("score") >= SURE) & (length >= LEAST_SURE_LENGTH))
    return _unpacked(known, docs, lang=F.when(replaced, F.col("lang_pred")).otherwise(label))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Ids play no part:
    different texts stay, also if their ids are null or the same."""
    keyed = with_row_keys(_packed(docs, "text"), "doc_id", "corpus-rows")
    kept = near_duplicates(keyed.select("doc_id", "text")).where("kept").select("doc_id")
    return _unpacked(keyed.join(kept, "doc_id", "left_semi"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret."""
    found = secret_scan.scan_secrets(_packed(docs, "text"), ["row", "text"])
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("secrets") > 0, length).otherwise(F.col("row.n_chars"))
    return _unpacked(clean, docs, **changed)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source by its weight, up to three times over."""
    return source_mix.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed texts into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2, 1024)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
