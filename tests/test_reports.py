"""Data checks and reports over one small folder of made-up tables, with results worked out by hand."""

import datetime as dt
import tempfile

import pytest

from dealmeter.plans import changes, customers, quality, reconciliation
from tests.minidata import d, ts, write_tables

DAY = dt.date(2025, 1, 1)
NEXT_DAY = 24 * 60


@pytest.fixture(scope="module")
def folder(spark):
    def deal(name, account, quote, products):
        lines = [(f"{name}-{p}", p, d(1)) for p in products]
        return (name, name, account, quote, None, "New Logo", "Closed Won", DAY, ts(0), ts(0), lines)

    def order(name, quote, minute, products):
        return (name, quote, "A1", "Active", DAY, ts(minute), [(f"{name}-{p}", p, d(1)) for p in products])

    def rate(name, item):
        return (name, "S1", item, name, d(1), None, d(2), "PerUnit", 1, ts(0))

    def change(number, minute, late, name, stage, before):
        return (number, ts(minute), ts(minute + late), name, "New Logo", stage, before, "update")

    def envelope(name, minute, body):
        return (name, ts(minute), "crm-callout", body)  # made-up posts, one of them cut off

    post = '{"body": "{\\"Opportunity_Id\\": \\"%s\\"}"}'
    second_win = change(3, 9, 111, "OP1", "Closed Won", "Open")
    return write_tables(
        spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables",
        opportunity=[deal("OP1", "A1", "Q1", ["P1", "PX"]), deal("OP2", "A1", "Q2", []), deal("OP3", "A9", "Q9", [])],
        opportunity_change=[change(1, 0, 0, "OP1", "Closed Won", "Open"), change(2, 5, 0, "OP1", "Open", "Closed Won"),
                            second_win, second_win, change(4, NEXT_DAY, 60, "OP2", "Closed Won", "Open")],
        request_envelope=[envelope("r1", 1, post % "OP1"), envelope("r2", 2, post % "OP1"), envelope("r3", 3, post % "OPX"),
                          envelope("r4", 4, '{"body": "')],
        crm_account=[(a, a, *[None] * 7, ts(0)) for a in ("A1", "A2")],
        crm_product=[(p, name, "CASH", "f", True, component, True, ts(0)) for p, name, component in
                     [("P1", "Calls", "C1"), ("P2", "Texts", "C1"), ("P3", "Data", "C2"), ("P4", "Data", "C2")]],
        sales_quote=[(q, o, True, "Accepted", None, None, ts(0)) for q, o in [("Q1", "OP1"), ("Q2", "OP2")]],
        sales_order=[order("O2", "Q1", 3, ["P1", "PY"]), order("O1", "Q1", 7, ["P1"]), order("O3", "QX", 1, []),
                     order("O4", None, 1, [])],
        consumption_rate=[rate("R1", "O1-P1"), rate("R2", "gone"), rate("R3", "gone")],
        billing_customer=[(1, "A1", "o", None, ts(0)), (2, " a1 ", "o", None, ts(0)), (3, "zz", "o", None, ts(0))],
        subscription_ledger=[
            ("A1", "9", "FALSE", "OP1", ts(1)), ("A1", "10", "TRUE", "OP1", ts(2)), ("A1", "10", "TRUE", "OP1", ts(2)),
            ("A2", "5", "false", None, ts(3)), ("A2", "6", "FALSE", None, ts(0)), ("A8", "7", "FALSE", None, ts(4)),
            ("A8", "8", "odd", "OP2", ts(4))],
        core_customer=[(1, "A1", "a", ts(0)), (2, "A2", "b", ts(0))],
        core_contract=[(10, 1, 1, "CashE US", None, "Active", DAY), (11, 7, 1, "CashE US", None, "Active", DAY)])


EXPECTED = [
    (quality.orphan_references, [("opportunity_account", 1), ("opportunity_quote", 1), ("line_product", 1), ("order_quote", 1),
                                 ("item_product", 1), ("rate_item", 2), ("contract_customer", 1)]),
    (quality.shared_components, [("C1", 2, 2)]),
    (quality.multi_order_quotes, [("Q1", 2, "O1", 2)]),
    (quality.duplicate_provisioning, [("OP1", 2, "9", "10")]),
    (quality.account_provisioning_status, [("A1", 2, 2, 1, 1, 0), ("A2", 0, 2, 2, 0, 0), ("A8", 0, 2, 1, 0, 1)]),
    (quality.won_order_latency, [("OP1", ts(0), ts(3), 180), ("OP2", ts(NEXT_DAY), None, None)]),
    (quality.envelope_errors, [("invalid", 1), ("unknown", 1), ("repeat", 1), ("first", 1)]),
    (reconciliation.stale_pending_accounts, [("A2", 2, ts(0), True), ("A8", 1, ts(4), False)]),
    (customers.customer_reference_mismatch, [(2, " a1 ", "A1")]),
    (changes.won_flip_flops, [("OP1", 2, ts(0), ts(9))]),
    (changes.late_change_arrivals, [(DAY, 3, 1, 6660), (dt.date(2025, 1, 2), 1, 0, 3600)]),
]


@pytest.mark.parametrize(("report", "rows"), EXPECTED, ids=[report.__name__ for report, _ in EXPECTED])
def test_report(spark, folder, report, rows):
    assert sorted(map(tuple, report(spark, folder).collect()), key=str) == sorted(rows, key=str)
