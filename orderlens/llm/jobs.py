"""Each operator applied to the tables under a storage root, as jobs of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (decontaminate, digest_index, hmm, lines, packing, phrases, quality, rules, simhash,
                           substring, toxicity, warc)
from orderlens.session import scratch_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity.score_held_out(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.score_held_out(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and keep-or-drop verdict of every document; good labelled documents are the trusted text."""
    return rules.judge(_table(spark, root, "documents"), _table(spark, root, "labels").where("quality = 1"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.pieces(_table(spark, root, "documents"), file))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts and digest after passages that earlier documents hold are removed."""
    return substring.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that repeat elsewhere, and the number of characters that went."""
    docs = _table(spark, root, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    return lines.remove_repeated_lines(docs).select(
        "doc_id", "text", (F.col("chars_before") - F.length("text")).alias("chars_removed"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_archive(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive all pages in ``folder`` (a new one by default) and list the records read back from it."""
    folder = folder or scratch_folder(spark, "page-archive")
    warc.write_archive(_table(spark, root, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a hidden Markov model of the corpus."""
    return hmm.score_held_out(_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return digest_index.exact_duplicates(_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return phrases.collocations(_table(spark, root, "documents"))
