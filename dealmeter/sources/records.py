"""Flatten landed CRM query responses into typed rows.

A response page is JSON text ``{"records": [{...}, ...]}`` with the CRM's
field names. Parsing uses a declared schema: a page without ``records`` or
with an empty array gives no row, a field missing from a record gives null,
and field names match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from dealmeter.schemas import BOUND, PRICE, QUANTITY
from dealmeter.sources.tables import conform

# CRM field names of each object the flow reads -> our column and type.
ORDER_ITEM_FIELDS = {
    "Id": ("order_item_id", "string"),
    "OrderId": ("order_id", "string"),
    "Product2Id": ("product_id", "string"),
    "Quantity": ("quantity", QUANTITY),
}
OPPORTUNITY_FIELDS = {
    "Id": ("opportunity_id", "string"),
    "AccountId": ("account_id", "string"),
    "SBQQ__PrimaryQuote__c": ("primary_quote_id", "string"),
    "Type": ("opportunity_type", "string"),
    "StageName": ("stage_name", "string"),
}
OPPORTUNITY_LINE_FIELDS = {
    "OpportunityId": ("opportunity_id", "string"),
    "Product2Id": ("product_id", "string"),
}
PRODUCT_FIELDS = {
    "Id": ("product_id", "string"),
    "Name": ("product_name", "string"),
    "ProductCode": ("product_code", "string"),
}
QUOTE_FIELDS = {
    "Id": ("quote_id", "string"),
    "SBQQ__PrimaryContact__c": ("primary_contact_id", "string"),
}
CONTACT_FIELDS = {
    "Id": ("contact_id", "string"),
    "Email": ("email", "string"),
}
ORDER_FIELDS = {
    "Id": ("order_id", "string"),
    "SBQQ__Quote__c": ("quote_id", "string"),
}
CONSUMPTION_SCHEDULE_FIELDS = {
    "Id": ("schedule_id", "string"),
    "SBQQ__OrderItem__c": ("order_item_id", "string"),
}
CONSUMPTION_RATE_FIELDS = {
    "Id": ("rate_id", "string"),
    "SBQQ__OrderItemConsumptionSchedule__c": ("schedule_id", "string"),
    "Name": ("rate_name", "string"),
    "SBQQ__LowerBound__c": ("lower_bound", BOUND),
    "SBQQ__Price__c": ("unit_price", PRICE),
}
ACCOUNT_FIELDS = {
    "Id": ("account_id", "string"),
    "Name": ("account_name", "string"),
    "ia_crm__Email_ID__c": ("email", "string"),
    "BillingStreet": ("street", "string"),
    "BillingCity": ("city", "string"),
    "BillingState": ("state", "string"),
    "BillingPostalCode": ("postal_code", "string"),
    "BillingCountry": ("country", "string"),
    "Phone": ("phone", "string"),
}


_TEXT = "_unreadable"


def page_schema(fields: dict) -> StructType:
    """Schema of a response page: ``records`` holding objects with the given fields."""
    rec = StructType([StructField(src, _spark_type(t)) for src, (_, t) in fields.items()])
    return StructType([StructField("records", ArrayType(rec))])


def _spark_type(t):
    if isinstance(t, DataType):
        return t
    if t == "string":
        return StringType()
    raise ValueError(t)


def unreadable_pages(pages: DataFrame, fields: dict = ORDER_ITEM_FIELDS, column: str = "value") -> DataFrame:
    """The pages, as they are, whose text is no complete response: cut off, empty, or not JSON of this shape.

    They give no records or only some, so they have to be fetched again. A null
    text means that there was no page.
    """
    schema = StructType([*page_schema(fields).fields, StructField(_TEXT, StringType())])
    page = F.from_json(F.col(column), schema, {"columnNameOfCorruptRecord": _TEXT})
    return pages.where(F.col(column).isNotNull() & (page.isNull() | page[_TEXT].isNotNull()))


def scan_records(pages: DataFrame, fields: dict = ORDER_ITEM_FIELDS, column: str = "value") -> DataFrame:
    """One row per record object of each page, renamed and typed by ``fields``."""
    parsed = pages.select(F.from_json(F.col(column), page_schema(fields)).alias("p"))
    recs = parsed.select(F.inline("p.records"))
    return conform(recs, {src: dst for src, (dst, _) in fields.items()})
