"""Customers and reconciliation on small made-up tables."""


from dealmeter.operators import customers as cust
from dealmeter.operators import reconcile as rec
from tests.minidata import ts

LEDGER = "reference string, subscription_id string, assoc_complete string, opportunity_id string, loaded_ts timestamp"


def test_email_fallbacks(spark):
    opp = spark.createDataFrame([("O1", "A1", "Q1"), ("O2", "A2", "Q2"), ("O3", "A3", "Q3"), ("O4", "A4", "Q9"), ("O5", "A5", "Q5")],
                                "opportunity_id string, account_id string, primary_quote_id string")
    acc = spark.createDataFrame([(a, "n", e, None, None, None, None, None, None, None)
                                 for a, e in [("A1", "a@x"), ("A2", None), ("A3", None), ("A4", None), ("A5", "")]],
                                "account_id string, account_name string, email string, street string, city string, state string, postal_code string, country string, phone string, created_ts timestamp")
    quotes = spark.createDataFrame([("Q1", ("C1", "c@x", "c")), ("Q2", ("C2", "c@x", "c")), ("Q3", None), ("Q5", ("C5", "c@x", "c"))],
                                   "quote_id string, primary_contact struct<contact_id:string,email:string,full_name:string>")
    got = {r.opportunity_id: (r.email, r.source) for r in cust.billing_emails(opp, acc, quotes).collect()}
    assert got == {"O1": ("a@x", "account"), "O2": ("c@x", "contact"), "O3": ("noemail@example.com", "placeholder"),
                   "O4": ("noemail@example.com", "placeholder"), "O5": ("", "account")}
    prof = {r.opportunity_id: r for r in cust.customer_profiles(opp, acc, quotes).collect()}
    assert (prof["O1"].street, prof["O1"].zip, prof["O1"].country, prof["O1"].phone) == ("123 No St.", "55555", "US", "555-555-5555")


def test_customer_match_is_exact_and_takes_smallest_id(spark):
    acc = spark.createDataFrame([("A1",), ("A2",), ("a3",)], "account_id string")
    bc = spark.createDataFrame([(5, "A10"), (7, "A2"), (3, "A2"), (9, "A3"), (4, None)], "billing_customer_id long, reference string")
    got = {r.account_id: (r.billing_customer_id, r.is_new, r.matches) for r in cust.match_customers(acc, bc).collect()}
    assert got == {"A1": (None, True, 0), "A2": (3, False, 2), "a3": (None, True, 0)}


def test_one_create_per_new_account_from_its_smallest_opportunity(spark):
    priced = spark.createDataFrame([("OP2", "A1"), ("OP1", "A1"), ("OP3", "A2")], "opportunity_id string, account_id string")
    matches = spark.createDataFrame([("A1", None, True, 0), ("A2", 9, False, 1)], "account_id string, billing_customer_id long, is_new boolean, matches long")
    prof = spark.createDataFrame([(o, "A1", "Org", "e", "s", "c", "st", "z", "CA", "p") for o in ["OP1", "OP2"]],
                                 "opportunity_id string, reference string, organization string, email string, street string, city string, state string, zip string, country string, phone string")
    out = cust.customer_commands(priced, prof, matches).collect()
    assert [(r.reference, r.opportunity_id, r.country, r.first_name, r.locale) for r in out] == [("A1", "OP1", "US", "Accounts", "en-US")]
    keep = cust.customer_commands(priced, prof, matches, country=None).first()
    assert keep.country == "CA"


def _recon_tables(spark, ledger_rows):
    ledger = spark.createDataFrame(ledger_rows, LEDGER)
    customers = spark.createDataFrame([(1, "A1"), (2, "A2"), (3, "A3")], "customer_id long, customer_number string")
    contracts = spark.createDataFrame(
        [(10, 1, 1, "CashE US", "old"), (11, 1, 2, "Cash US", None), (12, 1, 1, "CashE US", None),
         (20, 2, 3, None, None), (30, 3, 4, "Cashew Partners", None)],
        "contract_id long, customer_id long, register_id long, register_name string, text_field_2 string")
    return ledger, customers, contracts


def test_register_filter_and_patches(spark):
    ledger, customers, contracts = _recon_tables(spark, [
        ("A1", "9999999", "FALSE", None, ts(1)), ("A1", "10000000", "false", None, ts(2)), ("A1", "10000000", "false", None, ts(2)),
        ("A1", "5", "TRUE", None, ts(0)), ("A2", "7", "FALSE", None, ts(1)), ("A3", "8", " FALSE", None, ts(1))])
    pending = rec.pending_ledger(ledger)
    assert pending.count() == 4
    regs = {r.register_name for r in rec.filter_registers(contracts).collect()}
    assert regs == {"CashE US", "Cashew Partners"}
    matches = rec.match_contracts(pending, contracts, customers)
    assert sorted(r.contract_id for r in matches.collect()) == [10, 12]
    patches = {r.contract_id: (r.text_field2, r.previous) for r in rec.contract_patches(matches, pending).collect()}
    assert patches == {10: ("10000000", "old"), 12: ("10000000", None)}
    assert rec.pair_subscriptions(matches, pending).count() == 4
    fan = rec.contract_fanout(matches, pending).first()
    assert (fan.contracts, fan.pending_rows, fan.pairs, fan.naive_writes) == (2, 3, 6, 12)


def test_empty_ledger_gives_empty_results(spark):
    ledger, customers, contracts = _recon_tables(spark, [])
    pending = rec.pending_ledger(ledger)
    matches = rec.match_contracts(pending, contracts, customers)
    assert rec.contract_patches(matches, pending).count() == 0
    assert rec.completion_marks(matches).count() == 0


def test_merge_sets_every_row_of_marked_accounts(spark):
    ledger = spark.createDataFrame([("A1", "1", "FALSE", None, ts(0)), ("A1", "2", None, None, ts(0)), ("A1", "3", "TRUE", None, ts(0)),
                                    ("A2", "4", "FALSE", None, ts(0)), ("A1", "1", "FALSE", None, ts(0))], LEDGER)
    marks = spark.createDataFrame([("A1", "TRUE"), ("A1", "TRUE")], "reference string, assoc_complete string")
    out = rec.merge_completion(ledger, marks).collect()
    assert len(out) == 5
    assert sorted((r.reference, r.assoc_complete) for r in out) == [("A1", "TRUE")] * 4 + [("A2", "FALSE")]


def test_completion_marks_wait_for_every_patch_reply(spark):
    matches = spark.createDataFrame([("A1", 1), ("A1", 2), ("A2", 3)], "reference string, contract_id long")
    patches = spark.createDataFrame([("p1", "A1"), ("p2", "A1"), ("p3", "A2")], "command_id string, reference string")
    results = spark.createDataFrame([("p1", "ok", 1, None), ("p2", "error", None, "x"), ("p3", "ok", 2, None)],
                                    "command_id string, status string, remote_id long, error string")
    assert sorted(r.reference for r in rec.completion_marks(matches).collect()) == ["A1", "A2"]
    assert [r.reference for r in rec.completion_marks(matches, patches, results).collect()] == ["A2"]
