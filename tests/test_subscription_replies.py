"""Replies finish deals the same way in whatever order and batches they come."""

import json

from dealmeter.schemas import COMMAND_REPLY, SUBSCRIPTION_LEDGER
from dealmeter.streaming.subscription_replies import SubscriptionFollowUp
from tests.minidata import ts

# Made-up replies: repeated, contradicting and unknown ones among them.
REPLIES = [
    (1, "create_price_point:OP1|disk", "error", None, "busy", ts(1)), (2, "create_price_point:OP1|disk", "ok", "11", None, ts(2)),
    (3, "create_price_point:OP1|ring", "error", None, "no", ts(2)), (4, "create_subscription:OP1", "ok", "71", None, ts(9)),
    (5, "create_subscription:OP1", "ok", "70", None, ts(8)), (6, "create_customer:A2", "ok", "5", None, ts(3)),
    (7, "create_price_point:OP2|disk", "ok", "12", None, ts(3)), (8, "create_subscription:OP2", "error", None, "x", ts(4)),
    (9, "create_customer:A4", "error", None, "x", ts(3)), (10, "create_subscription:OP6", "ok", "90", None, ts(3)),
    (11, "create_customer:A9", "ok", "1", None, ts(3)), (2, "create_price_point:OP1|disk", "ok", "11", None, ts(2)),
]
DEALS = [("OP1", "A1"), ("OP2", "A2"), ("OP3", "A1"), ("OP4", "A4"), ("OP5", "A1"), ("OP6", "A1")]
NEEDS = [("OP1", "disk"), ("OP1", "ring"), ("OP2", "disk"), ("OP5", "disk")]


def test_states_commands_and_ledger_rows(spark, scratch):
    deals = spark.createDataFrame(DEALS, "opportunity_id string, account_id string")
    needs = spark.createDataFrame(
        [(o, f"create_price_point:{o}|{p}", p, f"C-{p}") for o, p in NEEDS]
        + [("OP2", "create_customer:A2", None, None), ("OP4", "create_customer:A4", None, None)],
        "opportunity_id string, command_id string, product_name string, component_id string")
    ledger = spark.createDataFrame([("A1", "90", "TRUE", None, ts(0))], SUBSCRIPTION_LEDGER)
    for name, batches in {"whole": [REPLIES], "cut": [REPLIES[8:], REPLIES[3:8], REPLIES[:3]]}.items():
        stream = SubscriptionFollowUp(spark, f"{scratch}/{name}", deals, needs)
        for epoch, rows in enumerate(batches):
            for _ in range(2 if epoch == 0 else 1):  # the first batch runs again, as after a stop
                stream.follow(spark.createDataFrame(rows, COMMAND_REPLY), epoch, ledger)
        assert {r.opportunity_id: (r.state, r.subscription_id) for r in stream.states().collect()} == {
            "OP1": ("created", "70"), "OP2": ("subscription_failed", None), "OP3": ("sent", None),
            "OP4": ("customer_failed", None), "OP5": ("waiting", None), "OP6": ("created", "90")}
        sent = {r.command_id: json.loads(r.payload)["components"] for r in stream.outbox.read().collect()}
        assert sorted(sent) == [f"create_subscription:OP{n}" for n in (1, 2, 3, 6)]
        assert [c["component_id"] for c in sent["create_subscription:OP1"]] == ["C-disk"]
        assert [tuple(r) for r in stream.ledger_rows().collect()] == [("A1", "70", "FALSE", "OP1")]
        assert [tuple(r) for r in stream.rejects().collect()] == [("OP4", None, "customer_failed")]
