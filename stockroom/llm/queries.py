"""Runnable jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import (
    fingerprints, infill, line_dedup, mixing, near_duplicates, packing, quality_rules, resharding, simhash, toxicity,
    url_filter, warc,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that reviewers found good."""
    return read(spark, folder, "labels").where("quality = 1").select("doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and read them back: payload size, digest and record type per page."""
    records = warc.archive_round_trip(spark, read(spark, folder, "pages"))
    return records.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("bigint"), "digest_ok")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, likelihood score and verdict of every document."""
    return quality_rules.apply_quality_rules(read(spark, folder, "documents"), trusted_documents(spark, folder),
                                             keep=["doc_id"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, and at which positions."""
    mix = mixing.mix_sources(read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken",
                      F.get("uses.position", F.lit(0)).alias("position")).orderBy("position", "doc_id")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 3-word shingles, similarity 0.85 or more."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"), shingle=3, percent=85)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document, from a model fitted on the labelled ones."""
    documents = read(spark, folder, "documents")
    model = toxicity.fit_from_labels(documents, read(spark, folder, "labels"))
    return toxicity.score_severity(documents, model)


def resharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Move the documents from the table's files to shards of near equal bytes, and read the shards back."""
    placed = resharding.reshard(resharding.numbered_files(read(spark, folder, "documents")), "old_shard", "row_key", shards)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
                         "old_shard", "moved")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removal of lines that at least three of them share, as digests of the remaining text."""
    kept = line_dedup.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenised documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), vocabulary_file())


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy edited in its second half, with their likeness."""
    return fingerprints.compare_with_edited(read(spark, folder, "documents"))


def documents_with_middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests of the output and the restored text."""
    return infill.fill_in_middle(read(spark, folder, "documents"), with_output=False)


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits, over 4-word shingles."""
    return simhash.fingerprint_groups(read(spark, folder, "documents"))
