import pytest

from stockroom import jobs
from stockroom.plans import documents
from stockroom.sources import documents as document_log
from tests.oracle import assert_same

NAMES = ["dedupe_documents", "parse_document_headers", "parse_document_lines", "quarantine_documents",
         "late_documents", "document_barcode_anomalies"]
CASES = [(getattr(jobs, n), getattr(documents, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("job,sql", CASES, ids=NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_documents_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _log(spark, rows):
    import datetime as dt
    t = dt.datetime(2025, 6, 1, 12, 0, 0)
    return spark.createDataFrame([(s, k, "api", t, p) for s, k, p in rows],
                                 "seq bigint, kind string, source string, received_at timestamp, payload string")


def test_parse_edge_cases(spark):
    # Payloads made up for the test: quoted integers, unknown fields, fractions, truncation.
    log = _log(spark, [
        (1, "open", '{"customer_id": "7", "date": "2025-06-01 10:00:00", "date_create": "2025-06-01", '
                    '"client_ref": "x", "products": [{"barcode": " 1", "amount": "3"}]}'),
        (2, "open", '{"customer_id": 7.5, "date": 5, "products": []}'),
        (3, "close", '{"date": "2025-06-01 10:00:00", "products": [{"barcode": "1", "amount": "x"}]}'),
        (4, "close", '{"date": "2025-06-01'),
        (5, "shipment", '{"date": "d", "supplier_id": 1, "emp_id": 2}'),
        (6, "teleport", '{}'),
        (6, "teleport", '{}'),
    ])
    heads = {r.seq: r for r in document_log.parse_document_headers(log).collect()}
    assert heads[1].customer_id == 7 and heads[1].line_count == 1 and heads[1].valid_json
    assert heads[2].customer_id is None and heads[2].date is None and heads[2].line_count == 0
    assert not heads[4].valid_json and heads[4].line_count == 0
    assert heads[5].line_count == 0
    lines = {(r.seq, r.line_no): r for r in document_log.parse_document_lines(log).collect()}
    assert lines[(1, 0)].barcode == " 1" and lines[(1, 0)].amount == 3
    assert lines[(3, 0)].amount is None
    problems = {r.seq: r.problem for r in document_log.quarantine_documents(log).collect()}
    assert problems == {2: "bad_type", 3: "bad_type", 4: "bad_json", 6: "unknown_kind"}


def test_only_readable_documents_are_passed_on(spark, tmp_path):
    # Payloads made up for the test.
    log = _log(spark, [(1, "delete", '{"id": 1}'), (1, "delete", '{"id": 1}'), (2, "delete", '{"id"'), (3, "teleport", "{}"),
                       (4, "delete", '{"id": "x"}'), (5, "role", "{}")])
    quarantined = document_log.write_quarantine(log, str(tmp_path))
    assert sorted(r.seq for r in quarantined.collect()) == [2, 3, 4]
    readable = spark.read.parquet(str(tmp_path / "readable"))
    assert sorted(r.seq for r in readable.collect()) == [1, 5] and readable.columns == log.columns


@pytest.mark.parametrize("report", [documents.late_documents, document_log.quarantine_documents])
def test_payloads_of_the_whole_log_are_not_sorted(spark, odd, report):
    """Repeated deliveries are dropped among the documents found, not in the log with all its payloads."""
    plan = report(jobs.read_doc_log(spark, odd))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1 and plan.index("Aggregate [") < plan.index("Union")


def test_a_payload_is_parsed_once(spark, odd):
    """However many fields and lines are read from it."""
    for kind in document_log.KINDS:
        parsed = document_log.parse_kind(jobs.read_doc_log(spark, odd), kind)
        assert parsed._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1
