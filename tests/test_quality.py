import pytest

from stockroom import jobs
from stockroom.plans import quality
from tests.oracle import assert_same

NAMES = ["unique_key_violations", "foreign_key_violations", "not_null_violations", "duplicate_logins",
         "orphan_shipment_history", "dispatch_status_consistency", "partial_close_dispatches",
         "close_customer_mismatch", "date_text_profile"]
CASES = [(getattr(jobs, n), getattr(quality, n.upper() + "_SQL")) for n in NAMES]


@pytest.mark.parametrize("job,sql", CASES, ids=NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_quality_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_login_key_ignores_case_and_outer_space(spark):
    df = spark.createDataFrame([(" Ann ",), ("ANN",), ("ann",)], "login string")
    keys = {r[0] for r in df.select(quality.login_key(df.login)).collect()}
    assert keys == {"ann"}


def test_login_key_folds_every_letter(spark):
    letters = [chr(i) for i in range(33, 0x1F000) if not 0xD800 <= i < 0xE000 and chr(i).casefold() != chr(i)]
    pairs = [(c, c.casefold()) for c in letters if len(c.casefold()) == 1]
    df = spark.createDataFrame(pairs, "login string, folded string")
    differing = df.where(quality.login_key(df.login) != quality.login_key(df.folded))
    assert len(pairs) > 1000 and differing.collect() == []
