"""Scanning landed CRM response pages."""

from decimal import Decimal

from dealmeter.sources import records


def test_pages_with_missing_keys_and_fields(spark):
    # Response pages made up for the test.
    pages = spark.createDataFrame([
        ('{"totalSize": 2, "records": [{"Id": "R1", "Name": "Tier 1", "SBQQ__LowerBound__c": 1, "SBQQ__Price__c": 5.25,'
         ' "SBQQ__OrderItemConsumptionSchedule__c": "S1"}, {"Id": "R2", "SBQQ__LowerBound__c": 101.5}]}',),
        ('{"records": []}',),
        ('{"done": true}',),
        ('{"records": [{"id": "lower-case key", "Name": "x"}]}',),
    ], "value string")
    rows = records.scan_records(pages, records.CONSUMPTION_RATE_FIELDS).collect()
    got = sorted((r.rate_id, r.schedule_id, r.rate_name, r.lower_bound, r.unit_price) for r in rows if r.rate_id)
    assert got == [("R1", "S1", "Tier 1", Decimal("1.0000"), Decimal("5.250000")),
                   ("R2", None, None, Decimal("101.5000"), None)]
    assert len(rows) == 3
    assert [r.rate_id for r in rows if r.rate_id is None] == [None]


def test_account_page(spark):
    pages = spark.createDataFrame([('{"records": [{"Id": "A1", "Name": "Acme", "BillingCountry": "CA", "Phone": ""}]}',)],
                                  "value string")
    r = records.scan_records(pages, records.ACCOUNT_FIELDS).first()
    assert (r.account_id, r.account_name, r.country, r.phone, r.email) == ("A1", "Acme", "CA", "", None)


def test_unreadable_pages_are_returned_as_they_are(spark):
    # Response pages made up for the test, some of them cut off.
    whole = '{"records": [{"Id": "I1", "Quantity": 2}, {"Id": "I2", "Quantity": 1}]}'
    texts = [whole, whole[:60], "", "not json", "[]", None, "{}", '{"records": []}', '{"done": false, "rec']
    pages = spark.createDataFrame(list(enumerate(texts)), "page int, value string")
    assert [r.order_item_id for r in records.scan_records(pages).collect()] == ["I1", "I2"]
    bad = records.unreadable_pages(pages)
    assert bad.columns == pages.columns
    assert {r.page: r.value for r in bad.collect()} == {i: texts[i] for i in (1, 2, 3, 4, 8)}
