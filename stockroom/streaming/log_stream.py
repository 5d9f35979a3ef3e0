"""Streaming jobs over the document log.

* ``ingest_documents``: lands the log in a raw table partitioned by UTC day of
  arrival, one row per seq. Each micro-batch is deduplicated in itself and
  against the rows already landed for the same arrival days (copies of a seq
  are identical rows, so they share the day partition; the anti-join reads
  only those day folders). A batch replayed after a restart therefore adds
  nothing twice, and no row is dropped for lateness because no watermark is
  used: the landed table is the deduplication state.
* ``hourly_document_counts``: documents per kind per hour of arrival; repeated
  deliveries count once (streaming ``dropDuplicates`` on seq, kept for the
  whole run so late copies are still recognised) and the hourly counts are
  kept in complete mode.
* ``apply_stream``: applies each micro-batch of new documents to the latest
  published state and publishes a version per batch (``plans.apply.log``);
  batches already published are skipped, and documents already applied are
  dropped, so a restart applies every document exactly once.

Sources are file tables of the log; ``trigger`` defaults to ``availableNow``
(process what is there, then stop), and a long-running deployment passes a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.publish import completed_versions, publish, read_version
from stockroom.plans.apply.log import apply_segment, published_verdicts
from stockroom.plans.apply.ordered import largest_ids
from stockroom.schema import DOC_LOG_SCHEMA, DOCUMENT_KINDS
from stockroom.session import intermediate_tables
from stockroom.sources.tables import State


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` itself for a folder of log files; for a single-file table a glob matching only it.

    File stream sources list folders or globs, not a bare file.
    """
    path = path.rstrip("/")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DOC_LOG_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not (trigger and "processingTime" in trigger):
        query.awaitTermination()
    return query


def ingest_documents(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     trigger: dict | None = None):
    """Land the log stream as a deduplicated raw table partitioned by received_day."""

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["seq"]).withColumn("received_day", F.to_date("received_at"))
        # Copies of a seq share its arrival day, so only the batch's day folders
        # of the landed table can hold them; the day list of one batch is small.
        days = [r["received_day"] for r in rows.select("received_day").distinct().collect()]
        folders = [f"{sink}/received_day={d.isoformat()}" for d in days if d is not None]
        folders = [f for f in folders if _exists(spark, f)]
        if folders:
            seen = spark.read.option("basePath", sink).parquet(*folders).select("seq")
            rows = rows.join(seen, "seq", "left_anti")
        rows.write.mode("append").partitionBy("received_day").parquet(sink)

    writer = read_log_stream(spark, source).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)


def hourly_document_counts(spark: SparkSession, source: str, query_name: str, checkpoint: str,
                           trigger: dict | None = None):
    """Documents per (hour of arrival, kind), into an in-memory table named ``query_name``."""
    counts = (read_log_stream(spark, source).dropDuplicates(["seq"])
              .groupBy(F.window("received_at", "1 hour").alias("w"), "kind")
              .agg(F.count(F.lit(1)).alias("documents"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kind",
                      "documents"))
    writer = (counts.writeStream.outputMode("complete").format("memory").queryName(query_name)
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger)


def apply_stream(spark: SparkSession, start: State, source: str, root: str, checkpoint: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Apply each micro-batch of new documents in seq order and publish a version per batch under ``root``."""
    known_ids = largest_ids(start)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:08d}"
        if name in completed_versions(spark, root):
            return
        done = [v for v in completed_versions(spark, root) if v.startswith("batch-")]
        state = read_version(spark, root) if done else start
        docs = batch.where(F.col("kind").isin(*DOCUMENT_KINDS))
        if done:
            docs = docs.join(published_verdicts(spark, root, done).select("seq"), "seq", "left_anti")
        with intermediate_tables():
            new_state, verdicts = apply_segment(state, docs, known_ids)
            publish(new_state, root, name, extra={"verdicts": verdicts})

    writer = (read_log_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger)


def stream_verdicts(spark: SparkSession, root: str) -> DataFrame:
    versions = sorted(v for v in completed_versions(spark, root) if v.startswith("batch-"))
    return published_verdicts(spark, root, versions)

