import tempfile
import threading

from pyspark.sql import functions as F

from stockroom.operators.publish import read_catalog, read_version, snapshot_state
from stockroom.plans.apply import alone, log
from stockroom.sources.tables import load_state, read_doc_log
from tests.replay import documents


def test_snapshot_counts_and_catalog(spark, odd):
    root = tempfile.mkdtemp(prefix="snap-")
    state = load_state(spark, odd)
    out = {r.table_name: r.rows for r in snapshot_state(state, root, "v1").collect()}
    for name, df in state.tables().items():
        assert out[name] == df.count()
    again = read_version(spark, root, "v1")
    assert again.product_history.count() == state.product_history.count()
    assert again.users.schema == state.users.schema
    assert read_catalog(spark, root).where("version = 'v1'").count() == 11


def test_verdict_summary_covers_every_document(spark, odd):
    summary = log.document_verdict_summary(load_state(spark, odd), read_doc_log(spark, odd))
    per_kind = {r.kind: r.n for r in summary.groupBy("kind").agg(F.sum("documents").alias("n")).collect()}
    docs = read_doc_log(spark, odd).dropDuplicates(["seq"])
    expected = {r.kind: r["count"] for r in docs.groupBy("kind").count().collect()}
    assert per_kind == expected


def test_verdicts_alone_do_not_work_out_the_state(spark, small, monkeypatch):
    worked_out = []
    monkeypatch.setattr(alone, "state_after", lambda *args: worked_out.append(args))
    result = alone.edit_products(load_state(spark, small), read_doc_log(spark, small))
    assert result.verdicts.count() > 0 and not worked_out
    assert result.state is None and len(worked_out) == 1


def _fingerprint(state):
    products = sorted((r.barcode, r.amount, r.name) for r in state.products.collect())
    dispatch = sorted((r.id, r.status_id, r.employee_id) for r in state.dispatch.collect())
    counts = {n: df.count() for n, df in state.tables().items()}
    return products, dispatch, counts


def test_resume_after_stop_equals_uninterrupted_run(spark, small):
    state = load_state(spark, small)
    doc_log = read_doc_log(spark, small)
    seqs = sorted(r["seq"] for r in documents(small, "close") + documents(small, "shipment"))
    width = (seqs[-1] - seqs[0]) // 2 + 1
    full_root = tempfile.mkdtemp(prefix="full-")
    full = log.apply_document_log(state, doc_log, full_root, segment_width=width)
    resumed_root = tempfile.mkdtemp(prefix="resumed-")
    first_cut = (seqs[0] // width + 1) * width
    log.apply_document_log(state, doc_log.where(F.col("seq") < first_cut), resumed_root, segment_width=width)
    resumed = log.apply_document_log(state, doc_log, resumed_root, segment_width=width)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, resumed.collect()))
    assert _fingerprint(read_version(spark, full_root)) == _fingerprint(read_version(spark, resumed_root))
    n_docs = doc_log.where(F.col("kind").isin("shipment", "open", "close", "refuse", "edit", "delete", "role",
                                               "user")).dropDuplicates(["seq"]).count()
    assert full.count() == n_docs


def test_log_in_segments_is_judged_once(spark, small, monkeypatch):
    judged, judge = [], log.judge_in_order
    monkeypatch.setattr(log, "judge_in_order", lambda *args: judged.append(args) or judge(*args))
    users = read_doc_log(spark, small).where("kind = 'user'")
    first, last = users.agg(F.min("seq"), F.max("seq")).first()
    root = tempfile.mkdtemp(prefix="segments-")
    verdicts = log.apply_document_log(load_state(spark, small), users, root, segment_width=(last - first) // 2 + 1)
    assert verdicts.count() == users.dropDuplicates(["seq"]).count()
    assert read_catalog(spark, root).select("version").distinct().count() > 1
    assert len(judged) == 1


def test_late_document_is_applied_once(spark, small):
    users = read_doc_log(spark, small).where("kind = 'user'")
    first = users.agg(F.min("seq")).first()[0]
    state, root = load_state(spark, small), tempfile.mkdtemp(prefix="late-")
    before = log.apply_document_log(state, users.where(F.col("seq") != first), root)
    assert before.where(F.col("seq") == first).count() == 0
    after = log.apply_document_log(state, users, root)
    assert after.where(F.col("seq") == first).count() == 1
    again = log.apply_document_log(state, users, root)
    assert again.count() == after.count() == before.count() + 1
    assert read_version(spark, root).users.count() == state.users.count() + again.where("accepted").count()


def test_publish_writes_only_appended_rows(spark, odd):
    from stockroom.operators.publish import publish
    from stockroom.plans.apply import simple

    state = load_state(spark, odd)
    result = simple.refuse_dispatches(state, read_doc_log(spark, odd))
    root = tempfile.mkdtemp(prefix="delta-")
    publish(result.state, root, "v1")
    catalog = {r.table_name: r for r in read_catalog(spark, root).collect()}
    assert catalog["users"].paths == [f"{odd}/users.parquet"]
    assert len(catalog["dispatch_history"].paths) == 2
    assert catalog["dispatch_history"].paths[0] == f"{odd}/dispatch_history.parquet"
    assert len(catalog["dispatch"].paths) == 1 and catalog["dispatch"].paths[0].startswith(root)
    again = read_version(spark, root, "v1")
    for name, df in result.state.tables().items():
        assert catalog[name].rows == df.count() == getattr(again, name).count()


def test_tables_are_written_at_the_same_time(spark):
    from stockroom.operators.publish import _at_once

    both = threading.Barrier(2, timeout=60)
    spark.sparkContext.setLocalProperty("spark.job.description", "publish")

    def job(n):
        both.wait()
        return n, spark.range(n).count(), spark.sparkContext.getLocalProperty("spark.job.description")

    try:
        assert _at_once(spark, job, [3, 5]) == [(3, 3, "publish"), (5, 5, "publish")]
    finally:
        spark.sparkContext.setLocalProperty("spark.job.description", None)
