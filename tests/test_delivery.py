"""Replies to commands, recovery of lost subscriptions and usage rating, on small tables made up for the tests."""

import datetime as dt

from dealmeter.operators import replies, usage
from dealmeter.plans import delivery
from dealmeter.schemas import COMMAND_REPLY, SUBSCRIPTION_LEDGER, USAGE_EVENT
from dealmeter.sinks.snapshots import SnapshotTable
from dealmeter.sources.tables import CatalogTables, Tables
from tests.minidata import d, ts, write_tables

MAY = dt.date(2025, 5, 1)


def test_one_ok_reply_settles_a_command_whatever_its_place(spark):
    rows = [(1, "a", "error", None, "busy", ts(1)), (2, "a", "ok", "7", None, ts(2)), (3, "b", "ok", "8", None, ts(1)),
            (4, "b", "error", None, "late", ts(2)), (5, "c", "error", None, None, ts(1)), (5, "c", "error", None, None, ts(1))]
    got = {r.command_id: (r.status, r.remote_id) for r in replies.settled(spark.createDataFrame(rows, COMMAND_REPLY)).collect()}
    assert got == {"a": ("ok", 7), "b": ("ok", 8), "c": ("error", None)}


def test_delivery_counts_name_every_kind_and_add_up(spark):
    commands = spark.createDataFrame([("create_customer", "a"), ("create_customer", "a"), ("create_customer", "b"),
                                      ("patch_contract", "c")], "kind string, command_id string")
    answers = spark.createDataFrame([("a", "ok"), ("c", "error"), ("other", "ok")], "command_id string, status string")
    got = {r.kind: tuple(r)[1:] for r in replies.delivery_counts(commands, answers).collect()}
    assert got == {"create_customer": (2, 1, 0, 1), "create_price_point": (0, 0, 0, 0),
                   "create_subscription": (0, 0, 0, 0), "patch_contract": (1, 0, 1, 0)}


def test_recovery_appends_once_and_keeps_unknown_deals_apart(spark, scratch):
    sent = [(1, "create_subscription:OP1", "ok", "50", None, ts(2)), (2, "create_subscription:OP2", "ok", "50", None, ts(3)),
            (3, "create_subscription:OP1", "error", None, "x", ts(4)), (4, "create_subscription:GONE", "ok", "51", None, ts(1)),
            (5, "create_subscription:OP2", "ok", "52", None, ts(1)), (6, "create_customer:A1", "ok", "53", None, ts(1))]
    deals = [(o, None, a, None, None, None, None, None, None, None, None) for o, a in (("OP1", "A1"), ("OP2", "A2"))]
    old = [("A2", "52", "TRUE", None, ts(0)), ("A2", "52", "TRUE", None, ts(0))]
    t = Tables(spark, write_tables(spark, f"{scratch}/in", command_result=sent, opportunity=deals))
    ledger = SnapshotTable(spark, f"{scratch}/ledger", SUBSCRIPTION_LEDGER)
    ledger.seed(spark.createDataFrame(old, SUBSCRIPTION_LEDGER))
    first = delivery.recover_subscriptions(t, ledger, f"{scratch}/created")
    assert [tuple(r) for r in first.collect()] == [("A1", "50", "FALSE", "OP1")]
    assert ledger.read().count() == 3
    assert delivery.recover_subscriptions(t, ledger, f"{scratch}/created").count() == 0
    assert ledger.read().count() == 3
    lost = spark.read.parquet(f"{scratch}/created/*/state=no_account").select("subscription_id").distinct()
    assert [r[0] for r in lost.collect()] == ["51"]


def test_a_month_is_charged_whole_at_the_tier_it_reaches(spark):
    events = [(1, "S1", "C1", d(60), MAY, ts(0)), (1, "S1", "C1", d(60), MAY, ts(0)), (2, "S1", "C1", d(50), MAY, ts(1)),
              (3, "S1", "C1", None, MAY, ts(1)), (4, "S1", "C2", d(-5), MAY, ts(1)), (5, "S1", "C3", d(1), MAY, ts(1)),
              (6, "S9", "C1", d(1), MAY, ts(1)), (7, "S1", "C4", d(1), MAY, ts(1))]
    ledger = spark.createDataFrame([("S1", "OP1"), ("S1", "OP1")], "subscription_id string, opportunity_id string")
    tiers = spark.createDataFrame(
        [("OP1", "disk", "C1", 1, d(0), d(99), d("0.5"), "H1"), ("OP1", "disk", "C1", 2, d(100), None, d("0.25"), "H1"),
         ("OP1", "seat", "C2", 1, d(0), None, d(1), "H2"), ("OP1", "calls", "C3", 1, d(0), None, d(1), "H3"),
         ("OP1", "texts", "C3", 1, d(0), None, d(1), "H4"), ("OP1", "mixed", "C4", 1, d(0), d(9), d(1), "H5"),
         ("OP1", "mixed", "C4", 2, d(10), None, d(1), "H6")],
        "opportunity_id string, product_name string, component_id string, tier_no long, starting_quantity decimal(18,4), "
        "ending_quantity decimal(18,4), unit_price decimal(18,6), schedule_id string")
    rated = usage.rate_usage(usage.monthly_usage(spark.createDataFrame(events, USAGE_EVENT)), ledger, tiers).collect()
    got = {(r.subscription_id, r.component_id): (r.quantity, r.product_name, r.tier_no, r.amount, r.status) for r in rated}
    assert got == {("S1", "C1"): (d(110), "disk", 2, d("27.5"), "rated"),
                   ("S1", "C2"): (d(-5), "seat", None, None, "below_first_tier"),
                   ("S1", "C3"): (d(1), None, None, None, "ambiguous"),
                   ("S1", "C4"): (d(1), None, None, None, "no_tiers"),
                   ("S9", "C1"): (d(1), None, None, None, "no_tiers")}


def test_an_account_is_complete_only_when_all_its_patches_were_accepted(spark, scratch):
    ledger = [("A1", "10", "FALSE", "OP1", ts(0)), ("A2", "20", "FALSE", "OP2", ts(0)), ("A2", "20", "FALSE", "OP2", ts(0))]
    contracts = [(1, 1, 5, "Cashe use", None, None, None), (2, 2, 5, "Cashe use", None, None, None),
                 (3, 2, 5, "Cashe use", None, None, None)]
    sent = [(1, "patch_contract:1|10", "ok", None, None, ts(1)), (2, "patch_contract:2|20", "ok", None, None, ts(1)),
            (3, "patch_contract:3|20", "error", None, "locked", ts(1)), (4, "patch_contract:3|19", "ok", None, None, ts(1))]
    folder = write_tables(spark, f"{scratch}/in", subscription_ledger=ledger, core_contract=contracts, command_result=sent,
                          core_customer=[(1, "A1", None, None), (2, "A2", None, None)])
    names = {}
    for name in ("command_result", "subscription_ledger", "core_customer", "core_contract"):
        names[name] = f"small_{name}"
        spark.read.parquet(f"{folder}/{name}.parquet").createOrReplaceTempView(names[name])
    done = delivery.follow_up_patches(CatalogTables(spark, names), f"{scratch}/out")
    got = {r.contract_id: (r.reply, r.account_complete) for r in done.outcomes.collect()}
    assert got == {1: ("ok", True), 2: ("ok", False), 3: ("error", False)}
    assert sorted((r.reference, r.assoc_complete) for r in done.ledger.read().collect()) == [
        ("A1", "TRUE"), ("A2", "FALSE"), ("A2", "FALSE")]
    assert [r.command_id for r in done.again.read().collect()] == ["patch_contract:3|20"]
