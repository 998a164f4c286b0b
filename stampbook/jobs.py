"""Job registry for `stampbook run`. Each job takes `(spark, data_dir)` and returns a DataFrame."""

import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stampbook.abuse import anomalies, bursts, resubmissions, rings
from stampbook.identity import clusters, households, linkage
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
from stampbook.models import lapse, recommendations, rejection, segments, volume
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
from stampbook.reports import (
    activity,
    estimates,
    families,
    points,
    products,
    profiles,
    rfm,
    spend,
)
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

# These jobs read a snapshot's sources, so they cannot run on a staging root.
_SOURCE_JOBS = (
    ingest.ingest_all_feeds,
    ingest.ingest_transactions,
    ingest.ingest_receipts,
    ingest.ingest_registrations,
    ingest.ingest_addresses,
    addresses.append_address_documents,
    daily.daily_run,
    transactions.merge_transactions,
    receipt_lines.quarantine_receipt_lines,
    address_lines.quarantine_address_lines,
    address_lines.address_json_schema,
    transaction_ids.extract_key_ranges,
    transaction_ids.transaction_id_gaps,
    receipt_files.stream_ingest_receipts,
)

_STAGED_FEED_JOBS = (
    load.load_all_targets,
    load.load_configured_address_dim,
    dimensions.load_registration_dim,
    dimensions.load_child_dim,
    fact.load_transaction_fact,
    fact.export_fact_bulk_files,
    history.backfill_transaction_fact,
    product_bridge.load_product_bridge,
    member_months.load_member_month_fact,
    receipt_verdicts.load_receipt_verdict_fact,
    consumers.upsert_registration_dim,
    consumers.registration_history,
    child_changes.child_dim_changes,
    late_receipts.merge_late_receipts,
    card_holders.receipt_consumer_as_of,
    card_holders.inferred_members,
    erasure.erase_departed_consumers,
    archive.archive_staging,
    receipt_keys.stable_surrogate_keys,
    registration_rules.validate_registrations,
    column_profile.profile_staged_feeds,
    integer_casts.audit_integer_casts,
    star_audit.audit_star_schema,
    reconciliation.reconcile_fact_load,
    reconciliation.loyalty_id_conflicts,
    receipt_timing.unloaded_receipts,
    receipt_timing.receipt_arrival_lag,
    receipt_claims.reconcile_receipt_claims,
    drift.receipt_feed_drift,
    spend.fact_spend_rollup,
    families.family_spend_by_state,
    profiles.consumer_profile,
    points.member_points_ledger,
    points.points_aging,
    rfm.member_rfm,
    activity.cohort_retention,
    activity.rolling_active_members,
    products.top_products_by_country,
    products.frequent_product_sets,
    estimates.approx_active_members,
    estimates.approx_spend_quantiles,
    estimates.approx_hot_keys,
    resubmissions.resubmitted_receipts,
    bursts.transaction_bursts,
    rings.flagged_account_distance,
    anomalies.member_anomaly_scores,
    clusters.consumer_identity_clusters,
    households.similar_addresses,
    linkage.consumer_record_linkage,
    rejection.receipt_rejection_model,
    lapse.member_lapse_model,
    segments.member_segments,
    recommendations.product_recommendations,
    volume.daily_volume_forecast,
    distinct_versions.stream_dedup_transactions,
    matching.stream_receipt_matching,
    hourly_totals.stream_hourly_totals,
    card_lookup.stream_loyalty_lookup,
    balances.stream_member_balances,
    visits.stream_member_visits,
)

JOBS = {job.__name__: job for job in (*_SOURCE_JOBS, *_STAGED_FEED_JOBS)}
SNAPSHOT_ONLY_JOBS = {job.__name__ for job in _SOURCE_JOBS}


def takes_run_date(name: str) -> bool:
    return "run_date" in inspect.signature(JOBS[name]).parameters


def run_job(
    spark: SparkSession, name: str, data_dir: str, run_date: date | None
) -> DataFrame:
    """Run the named job, passing `run_date` if it accepts one; None uses the job's default."""
    job_kwargs = {"run_date": run_date} if run_date and takes_run_date(name) else {}
    return JOBS[name](spark, data_dir, **job_kwargs)
