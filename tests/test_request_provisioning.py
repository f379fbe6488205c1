"""Posted requests are provisioned once, however they arrive and wherever the stream stops."""

import datetime as dt
import pathlib

from dealmeter.schemas import CONSUMPTION_RATE, REQUEST_ENVELOPE, SALES_ORDER, SUBSCRIPTION_LEDGER
from dealmeter.sources.tables import Tables
from dealmeter.streaming.request_provisioning import RequestProvisioning, start_request_provisioning
from dealmeter.streaming.sources import envelope_stream
from tests.minidata import d, land, ts, write_tables

DAY = 24 * 60


def envelope(request, minute, deal):
    # Made-up envelope posted by the CRM callout.
    return (request, ts(minute), "crm-callout", '{"body": "{\\"Opportunity_Id\\": \\"%s\\"}"}' % deal)


def order(n):
    return (f"O{n}", f"Q{n}", "A1", "s", dt.date(2025, 1, 1), ts(0), [(f"I{n}", "P1", d(1))])


def rates(n):
    return [(f"R{n}{i}", f"S{n}", f"I{n}", "Tier", d(bound), None, d(5), "volume", 1, ts(0)) for i, bound in enumerate((1, 101))]


def deal(n, product="P1"):
    return (f"OP{n}", "n", "A1", f"Q{n}", None, None, "x", dt.date(2025, 1, 1), ts(0), ts(0), [("L", product, d(1))])


def test_requests_wait_settle_and_come_again(spark, scratch):
    folder = write_tables(
        spark, f"{scratch}/tables", opportunity=[deal(1), deal(2), deal(3), deal(4, "P2"), deal(5)],
        crm_product=[("P1", "ring", "X-CASH", "f", True, "100", True, ts(0)), ("P2", "cup", "X", "f", False, None, True, ts(0))],
        crm_account=[("A1", "Acme", None, None, None, None, None, None, None, ts(0))],
        sales_quote=[(f"Q{n}", f"OP{n}", True, "s", None, None, ts(0)) for n in range(1, 6)],
        sales_order=[order(1), order(5)], consumption_rate=rates(1) + rates(5),
        subscription_ledger=[("A1", "77", "TRUE", "OP5", ts(0))])
    src, stores = f"{scratch}/source", RequestProvisioning(spark, f"{scratch}/stream")

    def post(number, *envelopes):
        land(spark, spark.createDataFrame(envelopes, REQUEST_ENVELOPE), src, f"request_envelope_{number}.parquet")
        run()

    def run():
        start_request_provisioning(envelope_stream(spark, src), Tables(spark, folder), stores).awaitTermination()

    def outcomes():
        return {r.opportunity_id: (r.request_id, r.outcome, r.price_points) for r in stores.requests().collect()}

    def commands():
        return sorted(r.command_id for r in stores.outbox.read().collect())

    post(0, envelope("r1", 5, "OP1"), envelope("r2", 5, "OP2"), envelope("r3", 5, "OP3"), envelope("r4", 5, "OP4"),
         envelope("r5", 5, "OP5"), envelope("r6", 5, "OP9"), ("r7", ts(5), "crm-callout", '{"body": "'))
    first = {"OP1": ("r1", "planned", 1), "OP2": ("r2", "no_order", 0), "OP3": ("r3", "no_order", 0),
             "OP4": ("r4", "not_usage", 0), "OP5": ("r5", "recorded", 0)}
    assert outcomes() == first
    assert commands() == ["create_customer:A1", "create_price_point:OP1|ring"]
    assert stores.rejects().count() == 0

    # The job stops between its writes and the commit; the batch runs again and adds nothing.
    for name in ("0", ".0.crc"):
        pathlib.Path(f"{scratch}/stream/checkpoint/commits/{name}").unlink(missing_ok=True)
    run()
    assert outcomes() == first and len(commands()) == 2

    # An order lands for one of the waiting deals; an earlier request for another comes late, a known one again.
    for rows, schema, name in (([order(2)], SALES_ORDER, "sales_order"), (rates(2), CONSUMPTION_RATE, "consumption_rate")):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/{name}.parquet")
    post(1, envelope("r0", 1, "OP3"), envelope("r8", DAY, "OP1"))
    assert outcomes() == first | {"OP2": ("r2", "planned", 1), "OP3": ("r0", "no_order", 0)}
    assert commands() == ["create_customer:A1", "create_price_point:OP1|ring", "create_price_point:OP2|ring"]

    # Eleven days on, the wait for the last order is over; what the ledger holds by then is recorded.
    spark.createDataFrame([("A1", "78", "FALSE", "OP1", ts(0))], SUBSCRIPTION_LEDGER).write.mode("append").parquet(
        f"{folder}/subscription_ledger.parquet")
    post(2, envelope("r9", 11 * DAY, "OP1"))
    assert outcomes()["OP1"] == ("r1", "recorded", 0)
    assert [tuple(r) for r in stores.rejects().collect()] == [("OP3", "no_order")]
    assert len(commands()) == 3
