"""Decode request envelopes posted to the provisioning entry point.

An envelope's ``value`` is JSON text whose ``body`` field is itself JSON text
holding ``{"Opportunity_Id": "..."}``. Parsing goes through Spark's VARIANT
type, which keeps each JSON value's own type: a body sent as an object
rather than text, or an id sent as a number, is told apart from the valid
form instead of being coerced into a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_KEY = "Opportunity_Id"


def _kind(v: Column) -> Column:
    """The JSON kind of a (small) variant: OBJECT, ARRAY, STRING, ... (null when absent)."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def strict_json(text: Column) -> Column:
    """The variant of a text that is one JSON value and nothing else; null otherwise.

    The parser stops after the first value. What follows it breaks at least
    one of two wrappings, an array or an object, so both must parse.
    """
    element = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(field.isNotNull(), element)


def decode_envelopes(envelopes: DataFrame, key: str = ID_KEY, column: str = "value") -> DataFrame:
    """Adds opportunity_id and error to each envelope; exactly one of the two is null.

    The parsing runs as a chain of projections so each JSON value is parsed
    once per row: Spark does not merge projections when that would repeat
    an expensive expression. The two results leave the chain through a
    one-row generator (``inline``): the optimizer cannot push a later filter
    on them (``error IS NULL``, or the not-null filter a join infers) below a
    generator, so it never copies the parse chain into a filter. Whether the
    envelope is an object is read from its first character (it parsed, so
    ``{`` means object), which avoids walking headers that can be kilobytes
    long.
    """
    value = F.col(column)
    step1 = envelopes.withColumn("_v", strict_json(value))
    step2 = (step1
             .withColumn("_obj", F.col("_v").isNotNull() & value.rlike(r"^\s*\{"))
             .withColumn("_body", F.when(F.col("_obj"), F.try_variant_get("_v", "$.body", "variant"))))
    step3 = (step2
             .withColumn("_body_kind", _kind(F.col("_body")))
             .withColumn("_body_text", F.when(F.col("_body_kind") == "STRING",
                                              F.try_variant_get("_body", "$", "string"))))
    step4 = step3.withColumn("_inner", strict_json(F.col("_body_text")))
    step5 = (step4
             .withColumn("_inner_obj", F.col("_inner").isNotNull() & F.col("_body_text").rlike(r"^\s*\{"))
             .withColumn("_id", F.when(F.col("_inner_obj"), F.try_variant_get("_inner", f"$.{key}", "variant"))))
    step6 = (step5
             .withColumn("_id_kind", _kind(F.col("_id")))
             .withColumn("_id_text", F.when(F.col("_id_kind") == "STRING", F.try_variant_get("_id", "$", "string"))))
    error = (F.when(value.isNull() | (value == F.lit("")), F.lit("empty_value"))
             .when(F.col("_v").isNull(), F.lit("malformed_json"))
             .when(~F.col("_obj"), F.lit("value_not_object"))
             .when(F.col("_body").isNull() | F.is_variant_null(F.col("_body")), F.lit("missing_body"))
             .when(F.col("_body_kind") != F.lit("STRING"), F.lit("body_not_text"))
             .when(F.col("_body_text") == F.lit(""), F.lit("empty_body"))
             .when(F.col("_inner").isNull(), F.lit("malformed_body"))
             .when(~F.col("_inner_obj"), F.lit("body_not_object"))
             .when(F.col("_id").isNull() | F.is_variant_null(F.col("_id")), F.lit("missing_id"))
             .when(F.col("_id_kind") != F.lit("STRING"), F.lit("id_not_text"))
             .when(F.col("_id_text") == F.lit(""), F.lit("empty_id")))
    step7 = step6.withColumn("_error", error)
    result = F.struct(F.when(F.col("_error").isNull(), F.col("_id_text")).alias("opportunity_id"),
                      F.col("_error").alias("error"))
    return step7.select(*envelopes.columns, F.inline(F.array(result)))


def parse_requests(envelopes: DataFrame, key: str = ID_KEY) -> DataFrame:
    """One row per envelope: request_id, received_ts, opportunity_id (untrimmed) or an error reason."""
    return decode_envelopes(envelopes, key).select("request_id", "received_ts", "opportunity_id", "error")
