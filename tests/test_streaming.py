import tempfile

from pyspark.sql import functions as F

from stockroom.sources.tables import read_doc_log, table_path
from stockroom.streaming import log_stream


def test_ingest_is_deduplicated_and_survives_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="ingest-")
    src = f"{work}/log"
    log = read_doc_log(spark, odd)
    seqs = sorted(r.seq for r in log.select("seq").distinct().collect())
    cut = seqs[len(seqs) // 2]
    # First half arrives, the stream stops, then the rest arrives (with repeats of the first half).
    log.where(F.col("seq") <= cut).write.parquet(f"{src}/part1")
    log_stream.ingest_documents(spark, src, f"{work}/raw", f"{work}/ck")
    log.write.parquet(f"{src}/part2")
    log_stream.ingest_documents(spark, src, f"{work}/raw", f"{work}/ck")
    raw = spark.read.parquet(f"{work}/raw")
    assert raw.count() == raw.select("seq").distinct().count() == len(seqs)
    mismatched = raw.where(F.col("received_day") != F.to_date("received_at")).count()
    assert mismatched == 0


def test_hourly_counts_match_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="hourly-")
    log_stream.hourly_document_counts(spark, table_path(odd, "doc_log"), "hourly_test", f"{work}/ck")
    got = {(r.window_start, r.kind): r.documents for r in spark.table("hourly_test").collect()}
    batch = (read_doc_log(spark, odd).dropDuplicates(["seq"])
             .groupBy(F.date_trunc("hour", "received_at").alias("h"), "kind").count().collect())
    assert got == {(r.h, r.kind): r["count"] for r in batch}


def test_stream_apply_matches_batch_apply_and_restarts_cleanly(spark, small):
    from stockroom.operators.publish import completed_versions
    from stockroom.plans.apply import log
    from stockroom.sources.tables import load_state

    work = tempfile.mkdtemp(prefix="stream-apply-")
    state = load_state(spark, small)
    log_stream.apply_stream(spark, state, table_path(small, "doc_log"), f"{work}/root", f"{work}/ck")
    log_stream.apply_stream(spark, state, table_path(small, "doc_log"), f"{work}/root", f"{work}/ck")
    assert completed_versions(spark, f"{work}/root") == {"batch-00000000"}
    streamed = sorted(map(tuple, log_stream.stream_verdicts(spark, f"{work}/root").collect()))
    batch = sorted(map(tuple, log.apply_document_log(state, read_doc_log(spark, small), f"{work}/batch").collect()))
    assert streamed == batch
