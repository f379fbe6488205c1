"""Won-transition detection, the usage gate, envelopes and rejects on small made-up tables."""

import json

import pytest

from dealmeter.operators import intake
from dealmeter.plans.context import Provisioning
from dealmeter.sources.envelopes import decode_envelopes, parse_requests
from dealmeter.sources.tables import Tables
from tests.minidata import d, ts, write_tables

CHANGE = "change_id long, change_ts timestamp, received_ts timestamp, opportunity_id string, opportunity_type string, stage_name string, old_stage_name string, op string"


def test_detect_won_cases(spark):
    rows = [
        (1, ts(1), ts(1), "A", "New Logo", "Closed Won", "Open", "update"),          # fires
        (2, ts(2), ts(2), "B", "New Logo", "Closed Won", "Closed Won", "update"),    # won -> won: no
        (3, ts(3), ts(3), "C", "New Logo", "Closed Won", None, "insert"),            # inserted won: no
        (4, ts(4), ts(4), "D", "New Logo", "Closed Won", None, "update"),            # null -> won: fires
        (5, ts(5), ts(5), "E", "new logo", "closed won", "Open", "update"),          # case only: fires
        (6, ts(6), ts(6), "F", "Renewal", "Closed Won", "Open", "update"),           # renewal: no
        (7, ts(7), ts(7), "G", "New Logo", "Closed Won ", "Open", "update"),         # trailing blank: no
        (8, ts(8), ts(8), "H", None, "Closed Won", "Open", "update"),                # null type: no
        (9, ts(9), ts(9), "I", "New Logo", "Closed  Won", "Open", "update"),         # double blank: no
        (1, ts(1), ts(9), "A", "New Logo", "Closed Won", "Open", "update"),          # redelivered copy
        (10, ts(10), ts(10), "A", "New Logo", "Closed Won", "Closed Lost", "update"),  # won again: fires
    ]
    out = intake.detect_won(spark.createDataFrame(rows, CHANGE))
    assert sorted(r.change_id for r in out.collect()) == [1, 4, 5, 10]


def test_usage_gate_is_case_sensitive_and_per_opportunity(spark, scratch):
    def line(p):
        return (p + "-line", p, d(1))

    folder = write_tables(
        spark, scratch,
        opportunity=[
            ("O1", "n", "A1", "Q1", None, None, "x", None, None, None, [line("P1"), line("P2")]),
            ("O2", "n", "A1", "Q2", None, None, "x", None, None, None, [line("P3")]),
            ("O3", "n", "A1", "Q3", None, None, "x", None, None, None, [line("P4"), line("P5")]),
            ("O4", "n", "A1", "Q4", None, None, "x", None, None, None, []),
            ("O5", "n", "A1", "Q5", None, None, "x", None, None, None, None),
        ],
        crm_product=[("P1", "a", "X-CASH-1", "f", True, None, True, None), ("P2", "b", "STD", "f", True, None, True, None),
                     ("P3", "c", "x-cash-1", "f", True, None, True, None), ("P4", "d", None, "f", True, None, True, None),
                     ("P5", "e", "CASH", "f", True, None, True, None)])
    t = Tables(spark, folder)
    g = {r.opportunity_id: (r.passes, r.cash_lines) for r in intake.gate_usage(t.opportunity, t.crm_product).collect()}
    assert g == {"O1": (True, 1), "O2": (False, 0), "O3": (True, 1), "O4": (False, 0), "O5": (False, 0)}


def test_envelope_decoding(spark):
    # Envelopes below are made up for the test.
    vals = [
        ("r1", '{"body": "{\\"Opportunity_Id\\": \\"OP1\\"}"}', "OP1"),
        ("r2", '{"body": {"Opportunity_Id": "OP1"}}', None),            # body as object
        ("r3", '{"body": "{\\"opportunity_id\\": \\"OP1\\"}"}', None),  # key in another case
        ("r4", '{"body": "{\\"Opportunity_Id\\": \\"\\"}"}', None),     # empty id
        ("r5", '{"body": "', None),                                     # truncated
        ("r6", None, None),
        ("r7", "", None),
        ("r8", '{"body": ""}', None),
        ("r9", '{"x": 1, "body": "{\\"a\\": 2, \\"Opportunity_Id\\": \\" OP2 \\"}"}', " OP2 "),  # extra fields, blanks kept
        ("r10", '{"body": "{\\"Opportunity_Id\\": 7}"}', None),
        ("r11", '{"headers": {"h": "v"}}', None),
    ]
    env = spark.createDataFrame([(r, ts(0), "crm-callout", v) for r, v, _ in vals],
                                "request_id string, received_ts timestamp, source string, value string")
    got = {r.request_id: (r.opportunity_id, r.error) for r in parse_requests(env).collect()}
    for rid, _, want in vals:
        oid, err = got[rid]
        assert oid == want, rid
        assert (err is None) == (want is not None), rid


def test_rejects_in_order_and_others_go_on(spark, scratch):
    line = [("L", "P1", d(1))]

    def opp(o, acct, quote):
        return (o, "n", acct, quote, None, None, "x", None, None, None, line)

    folder = write_tables(
        spark, scratch,
        opportunity_change=[(i, ts(i), ts(i), o, "New Logo", "Closed Won", "Open", "update")
                            for i, o in enumerate(["OPX", "O1", "O2", "O3", "O4", "O5", "O6"])],
        opportunity=[opp("O1", "A1", None), opp("O2", "A1", "Q2"), opp("O3", "A9", "Q3"), opp("O4", "A1", "Q4"),
                     opp("O5", "A1", "Q5"), ("O6", "n", "A1", "Q6", None, None, "x", None, None, None, [("L", "P2", d(1))])],
        crm_product=[("P1", "ring", "X-CASH", "f", True, "100", True, None), ("P2", "box", "STD", "f", True, None, True, None)],
        crm_account=[("A1", "Acme", None, None, None, None, None, None, None, None)],
        sales_quote=[(q, "x", True, "s", None, None, ts(0)) for q in ["Q2", "Q3", "Q4", "Q5", "Q6"]],
        sales_order=[("OR3", "Q3", "A9", "s", None, ts(0), [("I3", "P1", d(1))]),
                     ("OR4", "Q4", "A1", "s", None, ts(0), [("I4", "P1", d(1))]),
                     ("OR5", "Q5", "A1", "s", None, ts(0), [("I5", "P1", d(1))])],
        consumption_rate=[("R5", "S5", "I5", "Tier", d(1), None, d(2), "v", 1, ts(0))],
    )
    p = Provisioning.from_dir(spark, folder)
    got = {r.opportunity_id: r.reason for r in p.rejects.collect()}
    assert got == {"OPX": "no_opportunity", "O1": "no_quote", "O2": "no_order", "O3": "no_account", "O4": "no_rates"}
    assert [r.opportunity_id for r in p.priced.collect()] == ["O5"]
    assert p.tiers.select("component_id", "starting_quantity").collect()[0] == ("100", d(1))


def test_first_order_is_the_smallest_id(spark):
    opp = spark.createDataFrame([("O1", "Q1")], "opportunity_id string, primary_quote_id string")
    orders = spark.createDataFrame([("O2", "Q1", ["a"]), ("O10", "Q1", ["b"]), ("O3", None, ["c"])],
                                   "order_id string, quote_id string, items array<string>")
    r = intake.first_order(opp, orders).first()
    assert (r.order_id, r.order_count, r["items"]) == ("O10", 2, ["b"])


@pytest.mark.parametrize("text", ['%s garbage', '%s}', '%s]', '%s, "x": 1', '%s, {}', '%s],[1', '%s "'])
def test_envelopes_with_trailing_text_are_malformed(spark, text):
    # Deliberately corrupted envelopes, made up for the test.
    body = json.dumps({"Opportunity_Id": "OP1"})
    good = json.dumps({"body": body, "h": 1})
    rows = [("1", good), ("2", f" {good} "), ("3", text % good), ("4", json.dumps({"body": text % body}))]
    got = {r.request_id: (r.opportunity_id, r.error) for r in decode_envelopes(
        spark.createDataFrame(rows, "request_id string, value string")).collect()}
    assert got == {"1": ("OP1", None), "2": ("OP1", None), "3": (None, "malformed_json"), "4": (None, "malformed_body")}
