import hashlib
import hmac
from collections import Counter

import pytest

from stockroom import jobs
from stockroom.operators.publish import version_paths
from tests.replay import read


@pytest.mark.parametrize("secret", ["change-me", "a long passphrase, made up for the test, " * 3])
def test_copy_holds_pseudonyms_only(spark, odd, secret):
    key = lambda user_id: None if user_id is None else hmac.new(secret.encode(), str(user_id).encode(), hashlib.sha256).hexdigest()
    users = jobs.pseudonymise_state(spark, odd, secret)
    assert users.columns == ["user_key", "access", "is_delete"]
    assert Counter(map(tuple, users.collect())) == Counter((key(u["id"]), u["access"], u["is_delete"]) for u in read(odd, "users"))
    paths = version_paths(spark, jobs.publish_root(spark, "pseudonymised"))
    assert len(paths) == 11
    for name in ("shipments", "dispatch", "dispatch_history", "products_shipments"):
        copy = spark.read.parquet(*paths[name])
        expected = Counter(tuple(key(r[c]) if c in ("employee_id", "supplier_id", "customer_id") else r[c] for c in copy.columns)
                           for r in read(odd, name))
        assert Counter(map(tuple, copy.collect())) == expected


def test_mart_loads_stay_apart(spark, small):
    count = len(read(small, "product_history"))
    loads = [jobs.product_history_mart(spark, small) for _ in range(3)]
    assert [load.count() for load in loads] == [count] * 3
    assert len({load.first().dt for load in loads}) == 3
