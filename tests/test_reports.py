import itertools
from types import SimpleNamespace

import pytest

from stockroom import jobs
from stockroom.plans import reports
from tests.oracle import assert_same

CASES = [
    (jobs.user_info_by_login, reports.USER_INFO_BY_LOGIN_SQL),
    (jobs.dispatches_report, reports.DISPATCHES_REPORT_SQL),
    (jobs.dispatch_history_report, reports.DISPATCH_HISTORY_REPORT_SQL),
    (jobs.products_by_dispatch, reports.PRODUCTS_BY_DISPATCH_SQL),
    (jobs.dispatch_lines_report, reports.DISPATCH_LINES_REPORT_SQL),
    (jobs.shipments_report, reports.SHIPMENTS_REPORT_SQL),
    (jobs.shipment_history_report, reports.SHIPMENT_HISTORY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_texts_of_products_are_not_shuffled_with_the_lines(spark, capsys):
    # Made-up rows: null, unknown and repeated keys in all three tables.
    lines = [(1, 7, 5), (1, 7, 5), (2, 8, None), (3, 9, 1), (4, 7, 1), (1, 6, 1), (None, 7, 1), (1, None, 1), (None, None, 1)]
    products = [(7, "a", None, "x"), (8, "b", "d", "y"), (8, "c", "d", None), (9, None, "e", "z"), (None, "n", "n", "n")]
    dispatch = [(1, 10), (2, 11), (2, 11), (3, None), (None, 12)]
    state = SimpleNamespace(
        product_dispatch=spark.createDataFrame(lines, "dispatch_id long, product_id long, product_amount int"),
        products=spark.createDataFrame(products, "id long, name string, description string, barcode string"),
        dispatch=spark.createDataFrame(dispatch, "id long, customer_id long"))
    expected = [(d, customer, p, n, *texts) for (d, p, n), (own, customer), (product, *texts) in itertools.product(lines, dispatch, products)
                if d == own and p == product and None not in (d, p)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        report = reports.dispatch_lines_report(state)
        report.explain("formatted")
        assert sorted(map(str, map(tuple, report.collect()))) == sorted(map(str, expected))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert len(shuffles) == 4 and sum("product_description" in part for part in shuffles) == 1
