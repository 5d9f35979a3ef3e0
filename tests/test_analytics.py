import pytest

from stockroom import jobs
from stockroom.plans import activity, stock
from tests.oracle import assert_same

NAMES = {
    activity: ["daily_dispatch_volume", "daily_shipment_volume", "supplier_receipts", "top_customers_by_units",
               "employee_workload", "dispatch_status_summary", "dispatch_lead_time", "refusal_rate_by_customer",
               "open_dispatch_aging", "users_by_role", "customer_activity"],
    stock: ["inventory_valuation", "low_stock_products", "negative_stock_products", "stock_reconciliation",
            "running_stock_ledger", "daily_stock_levels", "monthly_stock_flow", "abc_product_classes",
            "open_demand_vs_stock", "deleted_products_in_open_dispatches", "refused_units_by_product",
            "product_price_changes"],
}
CASES = [(getattr(jobs, n), getattr(m, n.upper() + "_SQL")) for m, ns in NAMES.items() for n in ns]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_analytics_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
