"""Check that every job with an exact result matches its reference SQL query."""

import pytest

from stampbook.abuse import bursts, resubmissions, rings
from stampbook.identity import clusters
from stampbook.maintenance import (
    archive,
    card_holders,
    child_changes,
    consumers,
    erasure,
    late_receipts,
    receipt_keys,
    transactions,
)
from stampbook.plans import addresses, daily, ingest, load
from stampbook.quality import (
    address_lines,
    column_profile,
    drift,
    integer_casts,
    receipt_claims,
    receipt_lines,
    receipt_timing,
    reconciliation,
    registration_rules,
    star_audit,
    transaction_ids,
)
from stampbook.reports import activity, families, points, products, profiles, rfm, spend
from stampbook.star import (
    dimensions,
    fact,
    history,
    member_months,
    product_bridge,
    receipt_verdicts,
)
from stampbook.streaming import (
    balances,
    card_lookup,
    distinct_versions,
    hourly_totals,
    matching,
    receipt_files,
    visits,
)
from tests.support import assert_matches_sql

DETERMINISTIC_JOBS = {
    ingest.ingest_all_feeds: ingest.STAGED_TOTALS_SQL,
    ingest.ingest_transactions: ingest.INGESTED_TRANSACTIONS_SQL,
    ingest.ingest_receipts: ingest.INGESTED_RECEIPTS_SQL,
    ingest.ingest_registrations: ingest.INGESTED_REGISTRATIONS_SQL,
    ingest.ingest_addresses: ingest.INGESTED_ADDRESSES_SQL,
    load.load_all_targets: load.LOADED_TOTALS_SQL,
    dimensions.load_registration_dim: dimensions.REGISTRATION_DIM_SQL,
    dimensions.load_child_dim: dimensions.CHILD_DIM_SQL,
    product_bridge.load_product_bridge: product_bridge.PRODUCT_BRIDGE_SQL,
    member_months.load_member_month_fact: member_months.MEMBER_MONTHS_SQL,
    receipt_verdicts.load_receipt_verdict_fact: receipt_verdicts.RECEIPT_MILESTONES_SQL,
    star_audit.audit_star_schema: star_audit.STAR_AUDIT_SQL,
    receipt_keys.stable_surrogate_keys: receipt_keys.RECEIPTS_WITH_KEYS_SQL,
    transactions.merge_transactions: transactions.MERGED_TRANSACTIONS_SQL,
    consumers.upsert_registration_dim: consumers.CURRENT_CONSUMERS_SQL,
    consumers.registration_history: consumers.CONSUMER_HISTORY_SQL,
    child_changes.child_dim_changes: child_changes.CHILD_CHANGES_SQL,
    card_holders.receipt_consumer_as_of: card_holders.HOLDERS_AS_OF_SQL,
    card_holders.inferred_members: card_holders.PLACEHOLDER_MEMBERS_SQL,
    erasure.erase_departed_consumers: erasure.ERASURE_TOTALS_SQL,
    receipt_lines.quarantine_receipt_lines: receipt_lines.INVALID_RECEIPT_LINES_SQL,
    address_lines.quarantine_address_lines: address_lines.INVALID_ADDRESS_LINES_SQL,
    address_lines.address_json_schema: address_lines.JSON_FIELD_PROFILE_SQL,
    registration_rules.validate_registrations: registration_rules.RULE_FAILURES_SQL,
    column_profile.profile_staged_feeds: column_profile.COLUMN_PROFILE_SQL,
    integer_casts.audit_integer_casts: integer_casts.CAST_OUTCOMES_SQL,
    reconciliation.reconcile_fact_load: reconciliation.CONTROL_TOTALS_SQL,
    reconciliation.loyalty_id_conflicts: reconciliation.CARD_CONFLICTS_SQL,
    receipt_timing.unloaded_receipts: receipt_timing.UNMATCHED_RECEIPTS_SQL,
    receipt_timing.receipt_arrival_lag: receipt_timing.ARRIVAL_LAGS_SQL,
    transaction_ids.transaction_id_gaps: transaction_ids.ID_GAPS_SQL,
    receipt_claims.reconcile_receipt_claims: receipt_claims.RECEIPT_DISCREPANCIES_SQL,
    archive.archive_staging: archive.STORED_TOTALS_SQL,
    drift.receipt_feed_drift: drift.VALUE_DRIFT_SQL,
    spend.fact_spend_rollup: spend.SPEND_ROLLUP_SQL,
    families.family_spend_by_state: families.FAMILY_SPEND_SQL,
    profiles.consumer_profile: profiles.CONSUMER_PROFILES_SQL,
    points.member_points_ledger: points.POINTS_LEDGER_SQL,
    points.points_aging: points.UNSPENT_POINTS_BY_MONTH_SQL,
    rfm.member_rfm: rfm.RFM_SCORES_SQL,
    activity.cohort_retention: activity.RETENTION_BY_COHORT_SQL,
    activity.rolling_active_members: activity.DAILY_ACTIVE_MEMBERS_SQL,
    products.top_products_by_country: products.TOP_PRODUCTS_SQL,
    products.frequent_product_sets: products.PRODUCTS_BOUGHT_TOGETHER_SQL,
    resubmissions.resubmitted_receipts: resubmissions.REPEATED_BASKETS_SQL,
    bursts.transaction_bursts: bursts.BURSTS_SQL,
    rings.flagged_account_distance: rings.DISTANCE_TO_FLAGGED_SQL,
    clusters.consumer_identity_clusters: clusters.CONSUMER_CLUSTERS_SQL,
    receipt_files.stream_ingest_receipts: receipt_files.STREAMED_RECEIPTS_SQL,
    distinct_versions.stream_dedup_transactions: distinct_versions.DISTINCT_VERSIONS_SQL,
    matching.stream_receipt_matching: matching.MATCHES_SQL,
    hourly_totals.stream_hourly_totals: hourly_totals.HOURLY_TOTALS_SQL,
    card_lookup.stream_loyalty_lookup: card_lookup.CARD_LOOKUP_SQL,
    balances.stream_member_balances: balances.BALANCES_SQL,
    visits.stream_member_visits: visits.VISITS_SQL,
}

RANDOM_KEY_JOBS = {
    addresses.append_address_documents: (
        addresses.APPENDED_ADDRESSES_SQL,
        "document_id",
    ),
    fact.load_transaction_fact: (fact.TRANSACTION_FACT_SQL, "rtl_txn_key"),
    history.backfill_transaction_fact: (history.FACT_HISTORY_SQL, "rtl_txn_key"),
    late_receipts.merge_late_receipts: (late_receipts.REPAIRED_FACT_SQL, "rtl_txn_key"),
    daily.daily_run: (daily.INGESTED_FACT_SQL, "rtl_txn_key"),
    load.load_configured_address_dim: (load.ADDRESS_DIM_SQL, "regis_key"),
}


@pytest.mark.parametrize("job", DETERMINISTIC_JOBS)
def test_deterministic_job_matches_reference_sql(spark, snapshot, job):
    assert_matches_sql(job(spark, snapshot), snapshot, DETERMINISTIC_JOBS[job])


@pytest.mark.parametrize("job", RANDOM_KEY_JOBS)
def test_random_key_job_has_unique_keys_and_matches_reference_sql(spark, snapshot, job):
    assert_matches_sql(job(spark, snapshot), snapshot, *RANDOM_KEY_JOBS[job])
