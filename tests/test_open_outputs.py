"""Queries whose output is partly open: their fixed parts against reference SQL, and request accounting."""

from pyspark.sql import functions as F

from dealmeter.plans import intake
from dealmeter.plans.context import Provisioning
from tests.oracle import diff, duck, load_sql


def test_intake_validity_matches_sql(spark, sf0001):
    out = intake.request_intake(spark, sf0001).select(
        "request_id", "received_ts", "opportunity_id", F.col("error").isNotNull().alias("has_error"))
    a, b, na, nb = diff(out, duck(sf0001), load_sql("request_intake_validity"))
    assert not a and not b and na == nb


def test_each_request_is_skipped_rejected_or_priced(spark, sf0001):
    p = Provisioning.from_dir(spark, sf0001)
    req = {r.opportunity_id for r in p.requests.collect()}
    rejected = {r.opportunity_id for r in p.rejects.collect()}
    priced = {r.opportunity_id for r in p.priced.collect()}
    gated = {r.opportunity_id for r in p.gated.collect()}
    found = {r.opportunity_id for r in p.found.collect()}
    skipped = found - gated
    assert not (rejected & priced) and not (rejected & skipped) and not (priced & skipped)
    assert rejected | priced | skipped == req
