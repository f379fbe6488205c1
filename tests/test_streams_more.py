"""More stream and rerun behaviour on small made-up tables."""

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from dealmeter.operators import changes as ch
from dealmeter.plans.changes import CURRENT_STATE, CurrentStateTable
from dealmeter.schemas import OPPORTUNITY_CHANGE, REQUEST_ENVELOPE
from dealmeter.sources.tables import Tables
from dealmeter.streaming import envelope_intake, order_wait
from dealmeter.streaming.sources import change_stream, envelope_stream
from tests.minidata import land, ts, write_tables


def test_current_state_of_partial_deliveries(spark, sf0001, scratch):
    feed = Tables(spark, sf0001).opportunity_change
    table = CurrentStateTable(spark, f"{scratch}/current")
    # Overlapping and out of order, then everything again.
    table.upsert(feed.where("change_id % 3 > 0"))
    table.upsert(feed.where("change_id % 3 < 2"))
    want = sorted(map(tuple, ch.current_state(ch.dedup_changes(feed)).select(*CURRENT_STATE.fieldNames()).collect()), key=str)
    assert sorted(map(tuple, table.state.read().collect()), key=str) == want
    table.upsert(feed)
    assert sorted(map(tuple, table.state.read().collect()), key=str) == want
    # A delivery without changes, one after folding, and one that stopped before its states were added.
    table.upsert(feed.where("false"))
    table.state.fold()
    table.upsert(feed.where("change_id % 5 = 0"))
    new = feed.limit(1).withColumn("change_id", F.lit(10**9)).withColumn("change_ts", F.lit(ts(10**7)))
    table.counted.write(new, max(table.counted.batches()) + 1)
    table.upsert(new)
    states = {r.opportunity_id: r for r in table.state.read().collect()}
    moved = new.first().opportunity_id
    before = {row[0]: row for row in want}
    assert states[moved].last_change_id == 10**9 and states[moved].changes == before[moved][-1] + 1
    assert all(tuple(r) == before[o] for o, r in states.items() if o != moved)


def test_late_change_never_replaces_newer_state(spark):
    rows = [(2, ts(10), ts(10), "A", "New Logo", "Closed Won", "Open", "update"),
            (1, ts(5), ts(900), "A", "New Logo", "Open", None, "insert"),
            (3, ts(10), ts(11), "A", "New Logo", "Closed Lost", "Closed Won", "delete")]
    cs = ch.current_state(ch.dedup_changes(spark.createDataFrame(rows, OPPORTUNITY_CHANGE))).first()
    assert (cs.stage_name, cs.is_deleted, cs.last_change_id, cs.changes) == ("Closed Lost", True, 3, 3)


def _envelope(rid, minute, oid):
    # Made-up envelope posted by the CRM callout.
    body = '{\\"Opportunity_Id\\": \\"%s\\"}' % oid
    return (rid, ts(minute), "crm-callout", '{"body": "%s"}' % body)


def test_envelope_stream_keeps_earliest_request_across_restarts(spark, scratch):
    folder = write_tables(spark, f"{scratch}/tables", opportunity=[
        (o, "n", "A1", None, None, None, "x", dt.date(2025, 1, 1), ts(0), ts(0), []) for o in ("OP1", "OP2")])
    src = f"{scratch}/source"
    batches = [[_envelope("r2", 5, "OP1"), _envelope("r3", 6, "OPX")],
               [_envelope("r1", 1, "OP1"), _envelope("r4", 7, "OP2"), ("r5", ts(8), "manual-replay", '{"body": "')],
               [_envelope("r6", 9, "OP2")]]
    table = envelope_intake.intake_table(spark, f"{scratch}/intake")
    t = Tables(spark, folder)
    for i, rows in enumerate(batches):
        land(spark, spark.createDataFrame(rows, REQUEST_ENVELOPE), src, f"request_envelope_{i}.parquet")
        envelope_intake.start_envelope_intake(
            envelope_stream(spark, src), t, table, f"{scratch}/ckpt").awaitTermination()
    got = {r.opportunity_id: r.request_id for r in envelope_intake.read_requests(table).collect()}
    assert got == {"OP1": "r1", "OP2": "r4"}
    quarantine = envelope_intake.read_quarantine(table)
    reasons = {r.request_id: r.reason for r in quarantine.collect()}
    assert reasons["r3"] == "unknown_opportunity" and reasons["r5"] == "malformed_json"


def test_order_wait_by_event_time(spark, scratch):
    day = 24 * 60
    def opp(o, q):
        return (o, "n", "A1", q, None, None, "x", dt.date(2025, 1, 1), ts(0), ts(0), [])

    folder = write_tables(
        spark, f"{scratch}/tables",
        opportunity=[opp("OP1", "Q1"), opp("OP2", "Q2"), opp("OP3", "Q3"), opp("OP4", "Q4")],
        sales_order=[("O1", "Q1", "A1", "s", dt.date(2025, 1, 1), ts(-5), []),
                     ("O2", "Q2", "A1", "s", dt.date(2025, 1, 1), ts(2 * day), []),
                     ("O3", "Q3", "A1", "s", dt.date(2025, 1, 1), ts(20 * day), [])])
    def won(i, o, m):
        return (i, ts(m), ts(m), o, "New Logo", "Closed Won", "Open", "update")

    src = f"{scratch}/source"
    feed = [[won(1, "OP1", 0), won(2, "OP2", 0), won(3, "OP3", 0), won(4, "OP4", 0)],
            [(5, ts(30 * day), ts(30 * day), "OPZ", "New Logo", "Open", None, "insert"), won(6, "OP1", 29 * day)]]
    t = Tables(spark, folder)
    root = f"{scratch}/wait"
    for i, rows in enumerate(feed):
        land(spark, spark.createDataFrame(rows, OPPORTUNITY_CHANGE), src, f"opportunity_change_{i}.parquet")
        order_wait.start_order_wait(change_stream(spark, src), t, root, 10 * 24 * 3600).awaitTermination()
        if i == 0:
            first = {r.opportunity_id: r.status for r in order_wait.read_outcomes(spark, root).collect()}
            assert first == {"OP1": "ready", "OP2": "waiting", "OP3": "waiting", "OP4": "waiting"}
    out = {r.opportunity_id: (r.status, r.decided_ts) for r in order_wait.read_outcomes(spark, root).collect()}
    assert out["OP1"] == ("ready", ts(0))
    assert out["OP2"] == ("ready", ts(2 * day))
    assert out["OP3"][0] == "no_order" and out["OP4"][0] == "no_order"


def test_order_wait_stream_equals_its_rule_on_the_whole_feed(spark, sf0001):
    """With one batch, the stream's outcome equals the rule evaluated directly on the tables."""
    out = order_wait.order_wait_stream(spark, sf0001)
    t = Tables(spark, sf0001)
    feed = t.opportunity_change
    won = feed.where(
        (F.col("op") == "update") & (F.lower("stage_name") == "closed won") & (F.lower("opportunity_type") == "new logo")
        & (F.col("old_stage_name").isNull() | (F.lower("old_stage_name") != "closed won")))
    first_seen = won.groupBy("opportunity_id").agg(F.min("received_ts").alias("first_seen_ts"))
    now = feed.agg(F.max("received_ts")).first()[0]
    orders = t.sales_order.groupBy("quote_id").agg(F.min("created_ts").alias("order_ts"))
    opp = t.opportunity.select("opportunity_id", F.col("primary_quote_id").alias("quote_id"))
    j = first_seen.join(opp, "opportunity_id", "left").join(orders, "quote_id", "left")
    want = {}
    for r in j.collect():
        deadline = r.first_seen_ts + dt.timedelta(days=10)
        ready_at = max(r.first_seen_ts, r.order_ts) if r.order_ts else None
        if ready_at is not None and ready_at <= deadline and ready_at <= now:
            want[r.opportunity_id] = "ready"
        elif now >= deadline:
            want[r.opportunity_id] = "no_order"
        else:
            want[r.opportunity_id] = "waiting"
    assert {r.opportunity_id: r.status for r in out.collect()} == want


def test_usage_tiers_price_a_waiting_opportunity_once_its_order_lands(spark, scratch):
    from dealmeter.schemas import CONSUMPTION_RATE, SALES_ORDER
    from dealmeter.streaming import usage_tiers
    from tests.minidata import d

    def opp(o, q):
        return (o, "n", "A1", q, None, None, "x", dt.date(2025, 1, 1), ts(0), ts(0), [("L", "P1", d(1))])

    def rate(r, item, lb, price):
        return (r, "S-" + item, item, "Tier", d(lb), None, d(price), "volume", 1, ts(0))

    folder = write_tables(
        spark, f"{scratch}/tables",
        opportunity=[opp("OP1", "Q1"), opp("OP2", "Q2")],
        crm_product=[("P1", "ring", "X-CASH", "f", True, "100", True, ts(0))],
        crm_account=[("A1", "Acme", None, None, None, None, None, None, None, ts(0))],
        sales_quote=[("Q1", "OP1", True, "s", None, None, ts(0)), ("Q2", "OP2", True, "s", None, None, ts(0))],
        sales_order=[("O1", "Q1", "A1", "s", dt.date(2025, 1, 1), ts(0), [("I1", "P1", d(1))])],
        consumption_rate=[rate("R1", "I1", 1, 5), rate("R2", "I1", 101, 4)])
    def won(i, o):
        return (i, ts(i), ts(i), o, "New Logo", "Closed Won", "Open", "update")

    src, root = f"{scratch}/source", f"{scratch}/tiers"
    t = Tables(spark, folder)

    def run(i, rows):
        land(spark, spark.createDataFrame(rows, OPPORTUNITY_CHANGE), src, f"opportunity_change_{i}.parquet")
        usage_tiers.start_usage_tiers(change_stream(spark, src), t, root).awaitTermination()

    run(0, [won(1, "OP1"), won(2, "OP2")])
    assert {r.opportunity_id for r in usage_tiers.read_tiers(spark, root).collect()} == {"OP1"}
    # OP2's order and rates land after the first batch.
    spark.createDataFrame([("O2", "Q2", "A1", "s", dt.date(2025, 1, 2), ts(5), [("I2", "P1", d(1))])], SALES_ORDER) \
        .write.mode("append").parquet(f"{folder}/sales_order.parquet")
    spark.createDataFrame([rate("R3", "I2", 0, 2)], CONSUMPTION_RATE).write.mode("append").parquet(f"{folder}/consumption_rate.parquet")
    run(1, [(3, ts(3), ts(3), "OPX", "New Logo", "Open", None, "insert")])
    run(2, [won(4, "OP1"), won(5, "OP7")])
    assert usage_tiers.read_expired(spark, root).count() == 0
    run(3, [(6, ts(11 * 24 * 60), ts(11 * 24 * 60), "OPX", "New Logo", "Open", None, "update")])
    assert [r.opportunity_id for r in usage_tiers.read_expired(spark, root).collect()] == ["OP7"]
    tiers = usage_tiers.read_tiers(spark, root).collect()
    assert sorted((r.opportunity_id, r.tier_no) for r in tiers) == [("OP1", 1), ("OP1", 2), ("OP2", 1)]


def _forget_commit(root, batch):
    """Leave the stream as if it had stopped after writing a batch and before committing it."""
    for name in (f"{batch}", f".{batch}.crc"):
        path = pathlib.Path(root, "checkpoint", "commits", name)
        if path.exists():
            path.unlink()


def test_replayed_batches_keep_every_request(spark, scratch):
    """A job stops before its commit, the order and the opportunity record land, and the batch runs again."""
    from dealmeter.schemas import CONSUMPTION_RATE, OPPORTUNITY, SALES_ORDER
    from dealmeter.streaming import usage_tiers
    from tests.minidata import d

    def opp(o, q):
        return (o, "n", "A1", q, None, None, "x", dt.date(2025, 1, 1), ts(0), ts(0), [("L", "P1", d(1))])

    folder = write_tables(
        spark, f"{scratch}/tables", opportunity=[opp("OP1", "Q1")],
        crm_product=[("P1", "ring", "X-CASH", "f", True, "100", True, ts(0))],
        crm_account=[("A1", "Acme", None, None, None, None, None, None, None, ts(0))],
        sales_quote=[("Q1", "OP1", True, "s", None, None, ts(0)), ("Q2", "OP2", True, "s", None, None, ts(0))])
    src, t = f"{scratch}/source", Tables(spark, folder)
    tiers, wait = f"{scratch}/tiers", f"{scratch}/wait"

    def run():
        usage_tiers.start_usage_tiers(change_stream(spark, src), t, tiers).awaitTermination()
        order_wait.start_order_wait(change_stream(spark, src), t, wait, 10 * 24 * 3600).awaitTermination()

    won = [(i, ts(i), ts(i), o, "New Logo", "Closed Won", "Open", "update") for i, o in ((1, "OP1"), (2, "OP2"))]
    land(spark, spark.createDataFrame(won, OPPORTUNITY_CHANGE), src, "opportunity_change_0.parquet")
    run()
    _forget_commit(tiers, 0)
    _forget_commit(wait, 0)
    add = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/{name}.parquet")
    add([opp("OP2", "Q2")], OPPORTUNITY, "opportunity")
    add([(f"O{i}", f"Q{i}", "A1", "s", dt.date(2025, 1, 2), ts(1), [(f"I{i}", "P1", d(1))]) for i in (1, 2)],
        SALES_ORDER, "sales_order")
    add([(f"R{i}", f"S{i}", f"I{i}", "Tier", d(1), None, d(5), "volume", 1, ts(0)) for i in (1, 2)],
        CONSUMPTION_RATE, "consumption_rate")
    later = [(3, ts(9), ts(9), "OPX", "New Logo", "Open", None, "insert")]
    land(spark, spark.createDataFrame(later, OPPORTUNITY_CHANGE), src, "opportunity_change_1.parquet")
    run()
    assert sorted(r.opportunity_id for r in usage_tiers.read_tiers(spark, tiers).collect()) == ["OP1", "OP2"]
    outcomes = sorted((r.opportunity_id, r.status) for r in order_wait.read_outcomes(spark, wait).collect())
    assert outcomes == [("OP1", "ready"), ("OP2", "ready")]
