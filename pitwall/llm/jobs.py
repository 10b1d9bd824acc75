"""Named corpus jobs as functions of ``(spark, archive_folder)``.

Each applies one operator of this subpackage to a whole table of the archive and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    decontamination,
    importance_resampling,
    language_id,
    license_scan,
    log_bilinear,
    mixing,
    near_duplicates,
    quality_rules,
    sharding,
    token_files,
    url_filter,
)


def _table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{archive}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """The documents kept from training: those whose hashed id leaves 2 when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def score_language_model(spark: SparkSession, archive: str) -> DataFrame:
    """Log-probability of every document, by a model that learned from the six sevenths not held out."""
    docs = _table(spark, archive, "documents").select("doc_id", "text", _held_out(7).alias("held_out"))
    return log_bilinear.score(docs, log_bilinear.train(docs.filter("NOT held_out")))


def identify_languages(spark: SparkSession, archive: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters that are not held out."""
    docs = _table(spark, archive, "documents")
    model = language_id.train(docs.filter(~_held_out(4)))
    return language_id.classify(docs, model).select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def judge_quality(spark: SparkSession, archive: str) -> DataFrame:
    """Length, symbol and repetition measures of every document, and whether the rules keep it."""
    judged = quality_rules.judge(_table(spark, archive, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def judge_urls(spark: SparkSession, archive: str) -> DataFrame:
    """Host, path, deciding list entry and verdict of every crawled page."""
    pages = _table(spark, archive, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, ALLOWED_URLS, BLOCKED_URLS).drop("url")


def scan_document_licences(spark: SparkSession, archive: str) -> DataFrame:
    """Places of licence phrases in every document, and the licences its notices name."""
    return license_scan.scan_licences(_table(spark, archive, "documents")).select("doc_id", *license_scan.FIELDS[:-1])


def group_documents(spark: SparkSession, archive: str) -> DataFrame:
    """Group of near copies of every document, linked at 85 % of common three-word shingles."""
    grouped = near_duplicates.group_near_duplicates(_table(spark, archive, "documents"), words=3, percent=85)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_benchmark_leaks(spark: SparkSession, archive: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    return decontamination.find_leaks(_table(spark, archive, "documents"), _table(spark, archive, "benchmark"))


SHARDS = 8


def shard_documents(spark: SparkSession, archive: str) -> DataFrame:
    """Shard, slot and checksum of every document after a full shuffle into eight shards.

    ``grown_shard`` is where the document would go if there were one shard more.
    """
    written = sharding.write_shards(_table(spark, archive, "documents"), SHARDS)
    text = F.coalesce("text", F.lit("")).cast("binary")
    grown = sharding.shard_of(F.col("doc_id"), SHARDS + 1)
    return written.select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown.alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, archive: str) -> DataFrame:
    """Words taken from every document by a mix of all sources at cyclic weights."""
    mixed = mixing.mix_sources(_table(spark, archive, "documents"))
    return mixed.select("doc_id", *mixing.RESULT)


END_OF_TEXT = 2


def encode_documents(spark: SparkSession, archive: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from token files.

    ``tokenizer`` is the file of a byte-level tokenizer; by default that in the folder
    named by the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = token_files.write_token_files(_table(spark, archive, "documents"), tokenizer, END_OF_TEXT)
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def draw_like_benchmark(spark: SparkSession, archive: str) -> DataFrame:
    """Importance weight of every document for the benchmark's texts, and the rank of the quarter drawn."""
    docs, benchmark = _table(spark, archive, "documents"), _table(spark, archive, "benchmark")
    return importance_resampling.resample(docs, benchmark, percent=25, least_words=20, seed=7)
