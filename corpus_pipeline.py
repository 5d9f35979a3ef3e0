"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result to the session's shared folder and hands the reread table on. All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import line_dedup, mixing, near_duplicates, packing, quality_rules
from stockroom.llm.queries import read, trusted_documents, vocabulary_file
from stockroom.llm.resharding import numbered_files
from stockroom.session import intermediate_tables, materialize


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Columns that the stages read or change.
USED = ("doc_id", "text", "source")


def returns_documents(stage: Stage) -> Stage:
    """Rename all columns that the stage doesn't use while it runs, so none clashes with a column of its own."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        renamed = docs.toDF(*[c if c in USED else f"_column_{i}" for i, c in enumerate(docs.columns)])
        return stage(spark, renamed, folder).toDF(*docs.columns)
    return run_stage


@returns_documents
def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that fail the quality rules."""
    # Rows that repeat a doc_id with another text are judged apart.
    marked = docs.withColumn("_text", F.xxhash64("text"))
    judged = quality_rules.apply_quality_rules(marked, trusted_documents(spark, folder), keep=["doc_id", "_text"])
    rejected = judged.where("not kept").select(F.col("doc_id").alias("_id"), F.col("_text").alias("_rejected")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_rejected"))
    return marked.join(rejected, same, "left_anti").select(*docs.columns)


@returns_documents
def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that at least three documents share from all but one of them."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


@returns_documents
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates (5-word shingles, similarity 0.8 or more): the smallest doc_id's.

    Rows are told apart by their place in the table's files, so of rows delivered twice and of copies without
    doc_id one stays, too.
    """
    rows = numbered_files(docs)
    with intermediate_tables() as kept:
        groups = near_duplicates.near_duplicate_groups(
            rows.select(F.col("row_key").alias("doc_id"), "text"), shingle=5, percent=80)
        members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(
            rows.select("row_key", "doc_id"), "row_key")
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
        chosen = materialize(members.groupBy("component_id").agg(first).select("first.row_key"), "chosen")
        kept.append(chosen)
    return rows.join(chosen, "row_key", "left_semi").select(*docs.columns)


@returns_documents
def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order documents so that each source reaches its target share; one row per use."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the mixed documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_each_group),
    ("source mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
