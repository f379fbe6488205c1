"""Declared schemas of every input table and of the tables the jobs write.

Reading with a declared schema keeps empty or oddly typed inputs well typed
and lets the Parquet reader prune columns without inferring anything.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QUANTITY = DecimalType(18, 2)
BOUND = DecimalType(18, 4)
PRICE = DecimalType(18, 6)


def _s(name):
    return StructField(name, StringType(), True)


def _f(name, dtype):
    return StructField(name, dtype, True)


LINE_ITEM = StructType([_s("line_item_id"), _s("product_id"), _f("quantity", QUANTITY)])
ORDER_ITEM = StructType([_s("order_item_id"), _s("product_id"), _f("quantity", QUANTITY)])
CONTACT = StructType([_s("contact_id"), _s("email"), _s("full_name")])

OPPORTUNITY_CHANGE = StructType([
    _f("change_id", LongType()), _f("change_ts", TimestampType()), _f("received_ts", TimestampType()),
    _s("opportunity_id"), _s("opportunity_type"), _s("stage_name"), _s("old_stage_name"), _s("op"),
])

REQUEST_ENVELOPE = StructType([
    _s("request_id"), _f("received_ts", TimestampType()), _s("source"), _s("value"),
])

OPPORTUNITY = StructType([
    _s("opportunity_id"), _s("opportunity_name"), _s("account_id"), _s("primary_quote_id"),
    _s("contact_id"), _s("opportunity_type"), _s("stage_name"), _f("close_date", DateType()),
    _f("created_ts", TimestampType()), _f("last_modified_ts", TimestampType()),
    _f("line_items", ArrayType(LINE_ITEM)),
])

CRM_PRODUCT = StructType([
    _s("product_id"), _s("product_name"), _s("product_code"), _s("family"),
    _f("is_usage", BooleanType()), _s("component_id"), _f("is_active", BooleanType()),
    _f("created_ts", TimestampType()),
])

CRM_ACCOUNT = StructType([
    _s("account_id"), _s("account_name"), _s("email"), _s("street"), _s("city"), _s("state"),
    _s("postal_code"), _s("country"), _s("phone"), _f("created_ts", TimestampType()),
])

SALES_QUOTE = StructType([
    _s("quote_id"), _s("opportunity_id"), _f("is_primary", BooleanType()), _s("status"),
    _s("primary_contact_id"), _f("primary_contact", CONTACT), _f("created_ts", TimestampType()),
])

SALES_ORDER = StructType([
    _s("order_id"), _s("quote_id"), _s("account_id"), _s("status"),
    _f("effective_date", DateType()), _f("created_ts", TimestampType()),
    _f("items", ArrayType(ORDER_ITEM)),
])

CONSUMPTION_RATE = StructType([
    _s("rate_id"), _s("schedule_id"), _s("order_item_id"), _s("rate_name"),
    _f("lower_bound", BOUND), _f("upper_bound", BOUND), _f("unit_price", PRICE),
    _s("pricing_method"), _f("processing_order", IntegerType()), _f("created_ts", TimestampType()),
])

BILLING_CUSTOMER = StructType([
    _f("billing_customer_id", LongType()), _s("reference"), _s("organization"), _s("email"),
    _f("created_ts", TimestampType()),
])

SUBSCRIPTION_LEDGER = StructType([
    _s("reference"), _s("subscription_id"), _s("assoc_complete"), _s("opportunity_id"),
    _f("loaded_ts", TimestampType()),
])

CORE_CUSTOMER = StructType([
    _f("customer_id", LongType()), _s("customer_number"), _s("customer_name"),
    _f("created_ts", TimestampType()),
])

CORE_CONTRACT = StructType([
    _f("contract_id", LongType()), _f("customer_id", LongType()), _f("register_id", LongType()),
    _s("register_name"), _s("text_field_2"), _s("status"), _f("start_date", DateType()),
])

USAGE_EVENT = StructType([
    _f("usage_id", LongType()), _s("subscription_id"), _s("component_id"), _f("quantity", BOUND),
    _f("period_start", DateType()), _f("recorded_ts", TimestampType()),
])

COMMAND_REPLY = StructType([
    _f("result_id", LongType()), _s("command_id"), _s("status"), _s("remote_id"), _s("error"),
    _f("received_ts", TimestampType()),
])

# Tables the jobs write.
OUTBOX = StructType([_s("command_id"), _s("kind"), _s("payload")])
COMMAND_RESULT = StructType([
    _s("command_id"), _s("status"), _f("remote_id", LongType()), _s("error"),
])
REJECTS = StructType([_s("opportunity_id"), _s("product_name"), _s("reason")])
COMPLETION_MARK = StructType([_s("reference"), _s("assoc_complete")])

INPUT_SCHEMAS = {
    "opportunity_change": OPPORTUNITY_CHANGE,
    "request_envelope": REQUEST_ENVELOPE,
    "opportunity": OPPORTUNITY,
    "crm_product": CRM_PRODUCT,
    "crm_account": CRM_ACCOUNT,
    "sales_quote": SALES_QUOTE,
    "sales_order": SALES_ORDER,
    "consumption_rate": CONSUMPTION_RATE,
    "billing_customer": BILLING_CUSTOMER,
    "subscription_ledger": SUBSCRIPTION_LEDGER,
    "core_customer": CORE_CUSTOMER,
    "core_contract": CORE_CONTRACT,
    "usage_event": USAGE_EVENT,
    "command_result": COMMAND_REPLY,
}
