"""Applying the whole document log, publishing state versions, and resuming after a stop.

Documents of all kinds are applied together in seq order (``ordered``), so each
one sees what every earlier accepted document left. They are judged once. The state
may be published in consecutive segments of seq (``segment_width``); each starts from
the state the one before it left, so cutting changes no verdict and only sets how
many versions there are and how much work a stop can lose.

Every segment publishes a complete version (``operators.publish``) named
after the segment, holding the state and that segment's verdicts. A restart
continues from the last version with the documents that have no published
verdict, so each document is applied exactly once and the final state equals
an uninterrupted run. A document that arrives after its segment was published
is applied by the next run, after everything published before that run.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.publish import completed_versions, publish, read_catalog, read_version
from stockroom.plans.apply import alone, simple
from stockroom.plans.apply.effects import state_after
from stockroom.plans.apply.ordered import JudgedLog, judge_in_order, largest_ids, verdicts_of
from stockroom.schema import DOCUMENT_KINDS
from stockroom.session import intermediate_tables, materialize
from stockroom.sources.documents import dedupe_documents
from stockroom.sources.tables import State

KIND_JOBS = (
    ("user", simple.register_users),
    ("role", simple.change_user_roles),
    ("edit", alone.edit_products),
    ("delete", simple.delete_products),
    ("shipment", alone.receive_shipments),
    ("open", simple.open_dispatches),
    ("refuse", simple.refuse_dispatches),
    ("close", alone.close_dispatches),
)


def document_verdict_summary(state: State, doc_log: DataFrame) -> DataFrame:
    """Documents per (kind, reason) when each kind is applied alone to the same stored state.

    reason is 'accepted' for accepted documents and 'unknown_kind' for kinds
    outside the eight.
    """
    with intermediate_tables() as kept:
        kept.append(materialize(_verdict_counts(state, doc_log), "verdict-counts"))
    return kept[0]


def _verdict_counts(state: State, doc_log: DataFrame) -> DataFrame:
    parts = []
    for kind, job in KIND_JOBS:
        v = job(state, doc_log).verdicts
        parts.append(v.select("seq", F.lit(kind).alias("kind"),
                              F.coalesce("reason", F.lit("accepted")).alias("reason")))
    docs = dedupe_documents(doc_log)
    parts.append(docs.where(~F.col("kind").isin(*DOCUMENT_KINDS) | F.col("kind").isNull())
                 .select("seq", "kind", F.lit("unknown_kind").alias("reason")))
    return (reduce(DataFrame.unionByName, parts).groupBy("kind", "reason")
            .agg(F.countDistinct("seq").alias("documents")))


def apply_segment(state: State, docs: DataFrame, known_ids: Mapping[str, int]) -> tuple[State, DataFrame]:
    """Apply one segment's documents in seq order; returns the new state and (seq, kind, accepted, reason).

    ``known_ids`` are the largest ids stored before the whole log (``ordered.largest_ids``).
    """
    judged = judge_in_order(state, docs, known_ids)
    return state_after(state, judged), verdicts_of(judged)


def _part(judged: JudgedLog, state: State, within: Column) -> JudgedLog:
    """The judged documents of one segment; lines of products that earlier segments created get their ids from ``state``."""
    stored = state.products.groupBy("barcode").agg(F.min("id").alias("created_id"))
    lines = judged.lines.where(within).join(stored, "barcode", "left").withColumn(
        "product_id", F.coalesce("product_id", "created_id")).drop("created_id")
    return JudgedLog(judged.documents.where(within), lines)


def _segment_name(segment: int) -> str:
    return f"segment-{segment:08d}"


def apply_document_log(state: State, doc_log: DataFrame, root: str, segment_width: int | None = None) -> DataFrame:
    """Apply the whole log segment by segment, publishing one version per segment.

    ``state`` is the one stored before the log, also when a run resumes.
    Documents with a verdict published under ``root`` are skipped (resume).
    Returns the verdicts of all versions there.
    """
    spark = doc_log.sparkSession
    # Repeated deliveries are dropped per kind, as its documents are parsed.
    docs = doc_log.where(F.col("kind").isin(*DOCUMENT_KINDS))
    seg = F.floor(F.col("seq") / F.lit(segment_width)).cast("bigint") if segment_width else F.lit(0).cast("bigint")
    docs = docs.withColumn("segment", seg)
    done = completed_versions(spark, root)
    current, known_ids = state, largest_ids(state)
    if done:
        current = read_version(spark, root)
        applied = published_verdicts(spark, root, sorted(done)).select(F.col("seq").alias("applied_seq"))
        docs = docs.join(applied, F.col("seq").eqNullSafe(F.col("applied_seq")), "left_anti")
    # One small row per segment reaches the driver to schedule the segments.
    segments = [r["segment"] for r in docs.select("segment").distinct().orderBy("segment").collect()]
    if segments:
        with intermediate_tables():
            judged = judge_in_order(current, docs.drop("segment"), known_ids)
            for s in segments:
                name = _segment_name(s)
                if name in done:
                    name = f"{name}-after-{len(done)}"
                with intermediate_tables():
                    part = judged if len(segments) == 1 else _part(judged, current, seg == s)
                    publish(state_after(current, part), root, name, extra={"verdicts": verdicts_of(part)})
                done.add(name)
                if s != segments[-1]:
                    current = read_version(spark, root, name)
    return published_verdicts(spark, root, sorted(done))


def published_verdicts(spark, root: str, versions: list[str]) -> DataFrame:
    """The verdicts stored with the given versions (one small catalog row per version is read)."""
    cat = (read_catalog(spark, root).where(F.col("table_name") == "verdicts")
           .where(F.col("version").isin(*versions)).groupBy("version")
           .agg(F.max_by("paths", "published_at").alias("paths")))
    paths = [p for r in cat.collect() for p in r["paths"]]
    if not paths:
        return spark.createDataFrame([], "seq bigint, kind string, accepted boolean, reason string")
    return spark.read.parquet(*paths)

