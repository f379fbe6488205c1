"""Subscription commands and ledger rows on small made-up tables."""

from dealmeter.operators import subscriptions as subs
from dealmeter.plans import billing
from dealmeter.schemas import COMMAND_RESULT
from tests.minidata import ts

LEDGER = "reference string, subscription_id string, assoc_complete string, opportunity_id string, loaded_ts timestamp"


def test_components_keep_shared_ids_apart_sorted_by_name_and_may_be_empty(spark):
    ready = spark.createDataFrame([("OP1", "A1"), ("OP2", "A2")], "opportunity_id string, account_id string")
    price_points = spark.createDataFrame(
        [("OP1", "zeta", "C1", "n", 2, True), ("OP1", "alpha", "C1", "n", 1, True), ("OP1", "mid", "C2", "n", 1, True),
         ("OP1", "bad", "C3", "n", 1, False)],
        "opportunity_id string, product_name string, component_id string, name string, tiers long, valid boolean")
    # Replies made up for the test: the price point of "mid" failed.
    results = spark.createDataFrame(
        [("create_price_point:OP1|zeta", "ok", 30, None), ("create_price_point:OP1|alpha", "ok", 10, None),
         ("create_price_point:OP1|mid", "error", None, "rejected")], COMMAND_RESULT)
    accepted = subs.created_price_points(price_points, results)
    cmds = {r.opportunity_id: r for r in subs.subscription_commands(ready, accepted).collect()}
    assert [(c.component_id, c.enabled, c.price_point_id) for c in cmds["OP1"].components] == [("C1", True, 10), ("C1", True, 30)]
    assert cmds["OP2"].components == []
    assert (cmds["OP1"].customer_reference, cmds["OP1"].product_handle) == ("A1", "monthly-usage")


def test_customer_readiness(spark):
    priced = spark.createDataFrame([("OP1", "A1"), ("OP2", "A2"), ("OP3", "A3"), ("OP4", "A4")], "opportunity_id string, account_id string")
    matches = spark.createDataFrame([("A1", 5, False, 1), ("A2", None, True, 0), ("A3", None, True, 0), ("A4", None, True, 0)],
                                    "account_id string, billing_customer_id long, is_new boolean, matches long")
    results = spark.createDataFrame([("create_customer:A2", "ok", 7, None), ("create_customer:A3", "error", None, "x")], COMMAND_RESULT)
    got = {r.opportunity_id: r.customer_state for r in subs.customer_readiness(priced, matches, results).collect()}
    assert got == {"OP1": "existing", "OP2": "created", "OP3": "failed", "OP4": "waiting"}


def test_ledger_rows_once_per_opportunity(spark):
    commands = spark.createDataFrame([("OP1", "A1", "monthly-usage", []), ("OP2", "A2", "monthly-usage", [])],
                                     "opportunity_id string, customer_reference string, product_handle string, "
                                     "components array<struct<component_id:string,enabled:boolean,price_point_id:bigint>>")
    results = spark.createDataFrame([("create_subscription:OP1", "ok", 1234567, None), ("create_subscription:OP2", "error", None, "x")],
                                    COMMAND_RESULT)
    rows = subs.ledger_rows(commands, results)
    assert [(r.reference, r.subscription_id, r.assoc_complete) for r in rows.collect()] == [("A1", "1234567", "FALSE")]
    ledger = spark.createDataFrame([("A9", "99", "TRUE", None, ts(0)), ("A9", "99", "TRUE", None, ts(0))], LEDGER)
    once = subs.append_ledger(ledger, rows.unionByName(rows), loaded_ts=None)
    assert once.count() == 3
    twice = subs.append_ledger(once, rows)
    assert twice.count() == 3


def test_recorded_opportunities_are_not_provisioned_again(spark):
    requests = spark.createDataFrame([("OP1",), ("OP2",)], "opportunity_id string")
    ledger = spark.createDataFrame([("OP1",), (None,), ("OP1",)], "opportunity_id string")
    assert [r.opportunity_id for r in billing.unrecorded_requests(requests, ledger).collect()] == ["OP2"]
