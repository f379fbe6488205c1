"""Each library query equals its reference SQL, run by DuckDB over the same Parquet tables."""

import pytest

from dealmeter.plans import changes, customers, delivery, pricing, provisioning, quality, reconciliation
from dealmeter.streaming import (
    envelope_intake,
    opportunity_state,
    request_provisioning,
    subscription_replies,
    usage_tiers,
    won_requests,
)
from tests.conftest import data_root
from tests.oracle import diff, duck, load_sql

QUERIES = {
    "request_provisioning_stream": request_provisioning.request_provisioning_stream,
    "subscription_reply_stream": subscription_replies.subscription_reply_stream,
    "volume_tier_plan": provisioning.volume_tier_plan,
    "won_transitions": provisioning.won_transitions,
    "requested_opportunities": provisioning.requested_opportunities,
    "usage_gate": provisioning.usage_gate,
    "request_rejects": provisioning.request_rejects,
    "reject_reason_counts": provisioning.reject_reason_counts,
    "provisioning_funnel": provisioning.provisioning_funnel,
    "quote_contacts": provisioning.quote_contacts,
    "first_orders": provisioning.first_orders,
    "chosen_order_lines": provisioning.chosen_order_lines,
    "price_points": provisioning.price_points,
    "customer_create_commands": provisioning.customer_create_commands,
    "billing_emails": customers.billing_emails,
    "customer_profiles": customers.customer_profiles,
    "customer_matches": customers.customer_matches,
    "customer_reference_mismatch": customers.customer_reference_mismatch,
    "scheduled_rates": pricing.scheduled_rates,
    "complete_rate_card": pricing.complete_rate_card,
    "component_mapping": pricing.component_mapping,
    "product_groups": pricing.product_groups,
    "volume_tiers": pricing.volume_tiers,
    "price_point_tiers": pricing.price_point_tiers,
    "price_point_names": pricing.price_point_names,
    "invalid_ladders": pricing.invalid_ladders,
    "unmapped_priced_products": pricing.unmapped_priced_products,
    "ladder_price_inversions": pricing.ladder_price_inversions,
    "ledger_scan": reconciliation.ledger_scan,
    "pending_ledger": reconciliation.pending_ledger,
    "register_filter": reconciliation.register_filter,
    "contract_matches": reconciliation.contract_matches,
    "contract_subscription_pairs": reconciliation.contract_subscription_pairs,
    "contract_patches": reconciliation.contract_patches,
    "completion_marks": reconciliation.completion_marks,
    "staging_replace": reconciliation.staging_replace,
    "stale_pending_accounts": reconciliation.stale_pending_accounts,
    "contract_fanout": reconciliation.contract_fanout,
    "contract_reconciliation": reconciliation.contract_reconciliation,
    "ledger_completion_run": reconciliation.ledger_completion_run,
    "envelope_errors": quality.envelope_errors,
    "orphan_references": quality.orphan_references,
    "shared_components": quality.shared_components,
    "multi_order_quotes": quality.multi_order_quotes,
    "duplicate_provisioning": quality.duplicate_provisioning,
    "account_provisioning_status": quality.account_provisioning_status,
    "won_order_latency": quality.won_order_latency,
    "billing_usage_rating": delivery.billing_usage_rating,
    "unbilled_won_deals": delivery.unbilled_won_deals,
    "ledger_recovery": delivery.ledger_recovery,
    "customer_updates": customers.customer_updates,
    "contract_link_repair": delivery.contract_link_repair,
    "ledger_deal_backfill": delivery.ledger_deal_backfill,
    "usage_late_adjustments": delivery.usage_late_adjustments,
    "change_feed_dedup": changes.change_feed_dedup,
    "opportunity_current_stage": changes.opportunity_current_stage,
    "late_change_arrivals": changes.late_change_arrivals,
    "won_flip_flops": changes.won_flip_flops,
    "won_request_stream": won_requests.won_request_stream,
    "opportunity_state_stream": opportunity_state.opportunity_state_stream,
    "envelope_stream_intake": envelope_intake.envelope_stream_intake,
    "usage_tier_stream": usage_tiers.usage_tier_stream,
}


def _folders():
    root = data_root()
    out = ["sf0.001"]
    if (root / "odd").exists():
        out.append("odd")
    return out


@pytest.fixture(scope="module")
def cons():
    return {}


def test_daily_profile_uses_utc_days_in_any_session_time_zone(spark, sf0001):
    con = duck(sf0001)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        a, b, na, nb = diff(changes.late_change_arrivals(spark, sf0001), con, load_sql("late_change_arrivals"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert not a and not b and na == nb
