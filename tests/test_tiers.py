"""Hand-worked tier ladders, price texts and ladder checks."""

from hypothesis import given, settings
from hypothesis import strategies as st

from dealmeter.operators import pricing
from tests.minidata import d

CARD = "order_id string, product_name string, schedule_id string, rate_id string, lower_bound decimal(18,4), unit_price decimal(18,6)"


def ladder(spark, rows):
    df = spark.createDataFrame(rows, CARD)
    t = pricing.tier_texts(pricing.build_tiers(df, ("order_id", "product_name")))
    return [(r.tier_no, r.starting_text, r.ending_text, r.price_text)
            for r in t.orderBy("order_id", "product_name", "tier_no").collect()]


def test_basic_ladder(spark):
    rows = [("O1", "p", "S1", "R1", d(1), d(5)), ("O1", "p", "S1", "R2", d(101), d(4)), ("O1", "p", "S1", "R3", d(501), d(3))]
    assert ladder(spark, rows) == [(1, "1", "100", "5"), (2, "101", "500", "4"), (3, "501", None, "3")]


def test_one_rate(spark):
    assert ladder(spark, [("O1", "p", "S1", "R1", d(0), d("2.5"))]) == [(1, "0", None, "2.5")]


def test_rates_arriving_unordered_are_sorted_by_bound_then_rate_id(spark):
    rows = [("O1", "p", "S1", "R9", d(501), d(3)), ("O1", "p", "S1", "R8", d(1), d(5)), ("O1", "p", "S1", "R7", d(101), d(4)),
            ("O1", "p", "S1", "R1", d(101), d(6))]
    out = ladder(spark, rows)
    assert [x[1] for x in out] == ["1", "101", "101", "501"]
    assert out[1][3] == "6" and out[1][2] == "100"


def test_fractional_bounds_step_by_one(spark):
    rows = [("O1", "p", "S1", "A", d(0), d(1)), ("O1", "p", "S1", "B", d("10.5"), d(1)), ("O1", "p", "S1", "C", d(100), d(1))]
    assert [(x[1], x[2]) for x in ladder(spark, rows)] == [("0", "9.5"), ("10.5", "99"), ("100", None)]


def test_two_schedules_under_one_name_make_an_invalid_ladder(spark):
    rows = [("O1", "p", "S1", "A", d(1), d(5)), ("O1", "p", "S1", "B", d(101), d(4)),
            ("O1", "p", "S2", "C", d(1), d(5)), ("O1", "p", "S2", "D", d(101), d(4))]
    df = pricing.build_tiers(spark.createDataFrame(rows, CARD), ("order_id", "product_name"))
    got = [(r.starting_quantity, r.ending_quantity) for r in df.orderBy("tier_no").collect()]
    assert got == [(d(1), d(0)), (d(1), d(100)), (d(101), d(100)), (d(101), None)]
    s = pricing.ladder_summary(df, ("order_id", "product_name")).first()
    assert (s.schedules, s.bad_tiers, s.valid) == (2, 2, False)


def test_long_ladder_is_not_capped(spark):
    rows = [("O1", "p", "S1", f"R{i:04d}", d(i * 10), d(1)) for i in range(250)]
    assert len(ladder(spark, rows)) == 250


def test_groups_of_different_orders_never_mix(spark):
    rows = [("O1", "p", "S1", "A", d(1), d(5)), ("O2", "p", "S2", "B", d(50), d(4))]
    assert [x[2] for x in ladder(spark, rows)] == [None, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([(d("10.5000"),), (d("100.0000"),), (d("0"),), (d("-3.2500"),), (None,)], "x decimal(18,4)")
    from dealmeter.functions.text import decimal_text
    assert [r[0] for r in df.select(decimal_text("x")).collect()] == ["10.5", "100", "0", "-3.25", None]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=30, unique=True), st.randoms())
def test_single_schedule_ladder_has_no_gap_or_overlap(spark, bounds, rnd):
    rows = [("O1", "p", "S1", f"R{b:05d}", d(b), d(1)) for b in bounds]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, CARD).repartition(3)
    tiers = pricing.build_tiers(df, ("order_id", "product_name")).orderBy("tier_no").collect()
    starts = [int(t.starting_quantity) for t in tiers]
    assert starts == sorted(bounds)
    for a, b in zip(tiers, tiers[1:]):
        assert int(a.ending_quantity) + 1 == int(b.starting_quantity)
    assert tiers[-1].ending_quantity is None
    s = pricing.ladder_summary(spark.createDataFrame(rows, CARD).transform(
        lambda x: pricing.build_tiers(x, ("order_id", "product_name"))), ("order_id", "product_name")).first()
    assert s.valid


def test_price_point_label_example(spark):
    from dealmeter.functions.text import price_point_label
    df = spark.createDataFrame([("Acme", "OP1", "small ring"), (None, "OP1", "small ring")], "a string, k string, n string")
    assert [r[0] for r in df.select(price_point_label("a", "k", "n")).collect()] == ["Acme_772116", None]


def test_rate_card_drops_rows_with_missing_values(spark):
    lines = spark.createDataFrame([("O1", "A1", "L1", "P1"), ("O1", "A1", "L2", "P2"), ("O1", "A1", "L3", "P9")],
                                  "order_id string, account_id string, order_item_id string, product_id string")
    rates = spark.createDataFrame(
        [("R1", "S1", "L1", "Tier 1", d(1), d(5)), ("R2", "S1", "L1", None, d(101), d(4)), ("R3", "S1", "L1", "Tier 3", d(501), d(3)),
         ("R4", "S2", "L3", "Tier 1", d(1), d(1))],
        "rate_id string, schedule_id string, order_item_id string, rate_name string, lower_bound decimal(18,4), unit_price decimal(18,6)")
    products = spark.createDataFrame([("P1", "ring"), ("P2", "box")], "product_id string, product_name string")
    accounts = spark.createDataFrame([("A1", "Acme")], "account_id string, account_name string")
    card = pricing.rate_card(lines, rates, products, accounts)
    assert sorted(r.rate_id for r in card.collect()) == ["R1", "R3"]
    tiers = pricing.build_tiers(card, ("order_id", "product_name")).orderBy("tier_no").collect()
    assert [(t.starting_quantity, t.ending_quantity) for t in tiers] == [(d(1), d(500)), (d(501), None)]
