"""Corpus jobs over a folder with one ``<table>.parquet`` for each table.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``embeddings``
has ``vec_id`` and ``embedding``; ``benchmark`` has ``item_id`` and ``text``;
``labels`` has ``doc_id`` and ``quality``. Tokenizer files are read from the folder that
the environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclemarket.llm import language_id, lexical_search, license_scan, quality_model, quality_rules, secret_scan, source_mix, spelling, token_files
from vehiclemarket.llm.embedding_dedup import near_duplicate_vectors
from vehiclemarket.llm.near_dedup import near_duplicates
from vehiclemarket.sources.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Documents that language models never learn from: every third by the
    CRC-32 of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree by 75 % or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; those held out show how well."""
    documents = read_table(spark, data_dir, "documents")
    trees = language_id.train(documents.where(~held_out()))
    predicted = language_id.predict(documents, trees, ["doc_id"])
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to binary files and read them back."""
    folder = token_files.token_folder(spark)
    path = _tokenizer("word_bpe_49k.json", tokenizers)
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), path, 1, folder)
    return token_files.read_token_files(files, folder)


def document_quality(spark: SparkSession, data_dir: str, policy: str = "v2") -> DataFrame:
    """Measure every document and judge it by a version of the quality rules."""
    judged = quality_rules.apply_policy(quality_rules.ledger(read_table(spark, data_dir, "documents")), policy)
    base = quality_rules.rule_bits(quality_rules.POLICIES["v1"])
    return judged.withColumn("base_failed", F.col("failed").bitwiseAND(F.lit(base)) != 0).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license statements in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document; spans only, never their text."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources by weight takes from each document."""
    return source_mix.taken_words(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their terms: where
    to look first for test questions that leaked into the corpus."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus's words into spellings of a more common word."""
    return spelling.spelling_variants(spelling.count_words(read_table(spark, data_dir, "documents")))


# From this probability of good quality on a document counts as good: a wrongly
# dropped document costs more than a kept bad one.
LEAST_QUALITY = 0.3


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality as people labelled it. Every fifth by
    the CRC-32 of its id is never learned from and shows how well that works."""
    documents = read_table(spark, data_dir, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~unseen).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.predict(documents, quality_model.train(documents.where(~unseen), labels), ["doc_id"])
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))
