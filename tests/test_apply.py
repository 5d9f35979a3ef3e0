import pytest

from stockroom import jobs
from stockroom.operators.publish import read_version
from stockroom.sources.tables import load_state
from tests.mixed_replay import replay_log
from tests.replay import replay
from tests.test_ordered_log import check_state

KINDS = {"shipment": jobs.receive_shipments, "open": jobs.open_dispatches, "close": jobs.close_dispatches,
         "refuse": jobs.refuse_dispatches, "edit": jobs.edit_products, "delete": jobs.delete_products,
         "role": jobs.change_user_roles, "user": jobs.register_users}


@pytest.mark.parametrize("kind", list(KINDS))
def test_verdicts_and_published_state_match_replay(spark, odd, kind):
    expected, _ = replay(odd, kind)
    job = KINDS[kind]
    got = {r.seq: (r.accepted, r.reason) for r in job(spark, odd).collect()}
    assert set(got) == set(expected)
    wrong = {s: (got[s], expected[s]) for s in expected if got[s] != (expected[s] is None, expected[s])}
    assert not wrong, list(wrong.items())[:10]
    store, reasons = replay_log(odd, [kind])
    assert reasons == expected
    published = read_version(spark, jobs.publish_root(spark, job.__name__.replace("_", "-")))
    check_state(load_state(spark, odd), published, store)
