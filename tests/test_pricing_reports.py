"""Order-level pricing reports over a few made-up orders, with results worked out by hand."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from dealmeter.plans import pricing
from tests.minidata import d, ts, write_tables


@pytest.fixture(scope="module")
def folder(spark):
    def order(name, account, products):
        items = [(f"{name}-{p}", p, d(1)) for p in products]
        return (name, "Q1", account, "Active", dt.date(2025, 1, 1), ts(0), items)

    def rate(name, item, bound, price):
        return (name, f"S-{item}", item, name.lower(), bound, None, d(price), "PerUnit", 1, ts(0))

    return write_tables(
        spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables",
        crm_account=[("A1", "Acme", *[None] * 7, ts(0))],
        crm_product=[(p, name, "CASH", "f", True, component, True, ts(0)) for p, name, component in
                     [("P1", "Calls", "C1"), ("P2", "Texts", None), ("P3", "Data", "C3"), ("P4", "texts", "C4")]],
        sales_order=[order("O1", "A1", ["P1", "P2", "P3"]), order("O2", "A1", ["P2"]), order("O3", "A9", ["P2", "P1"]),
                     order("O4", "A1", ["P1", "PX"])],
        consumption_rate=[
            rate("R1", "O1-P1", d(1), 2), rate("R2", "O1-P1", d(10), 3), rate("R3", "O1-P1", d(20), "2.5"),
            rate("R4", "O1-P2", d(1), 1), rate("R5", "O1-P3", None, 4),
            rate("R6", "O2-P2", d(1), 1), rate("R7", "O2-P2", d(5), "0.5"),
            rate("R8", "O3-P2", d(1), 1), rate("R9", "gone", d(1), 1)])


def scheduled(order, product, name=None, bound=None, price=None):
    item = f"{order}-{product}"
    return (order, item, product, name and f"S-{item}", name, name and name.lower(), bound, price)


EXPECTED = [
    (pricing.scheduled_rates, [
        scheduled("O1", "P1", "R1", d(1), d(2)), scheduled("O1", "P1", "R2", d(10), d(3)),
        scheduled("O1", "P1", "R3", d(20), d("2.5")), scheduled("O1", "P2", "R4", d(1), d(1)),
        scheduled("O1", "P3", "R5", None, d(4)), scheduled("O2", "P2", "R6", d(1), d(1)),
        scheduled("O2", "P2", "R7", d(5), d("0.5")), scheduled("O3", "P2", "R8", d(1), d(1)),
        scheduled("O3", "P1"), scheduled("O4", "P1"), scheduled("O4", "PX")]),
    # A rate without a lower bound still makes its product a priced one; a name in other letters is another name.
    (pricing.component_mapping, [("O1", "Calls", "C1"), ("O1", "Data", "C3")]),
    # O3 belongs to an unknown account, so its rate card is incomplete.
    (pricing.unmapped_priced_products, [("Texts", 2, 3)]),
    (pricing.ladder_price_inversions, [("O1", "Calls", 3, 1, d(1))]),
]


@pytest.mark.parametrize(("report", "rows"), EXPECTED, ids=[report.__name__ for report, _ in EXPECTED])
def test_report(spark, folder, report, rows):
    assert Counter(map(tuple, report(spark, folder).collect())) == Counter(rows)
