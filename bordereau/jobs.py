"""Registry of jobs by name. Each job takes a SparkSession and an input location and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bordereau.accounting import (
    earning,
    fees,
    in_force,
    losses,
    tie_out,
    vocabulary,
    written,
)
from bordereau.analytics import cancellation_risk, claims, portfolio, reserves
from bordereau.ingest import (
    backfill,
    document_purge,
    extracts,
    fee_table,
    home_premium,
    landing_load,
    load_log,
    policy_load,
    purge,
    quarantine,
    submissions,
)
from bordereau.plans import (
    agency_production,
    claim_archive,
    close,
    experience,
    home_register,
    policy_experience,
    premium_ledger,
    premium_loss,
    reconcile,
    register,
    restatements,
)
from bordereau.policies import book, changes, current, directory, history, records
from bordereau.quality import audits, documents, profile
from bordereau.reconciliation import ledgers, matching, variance
from bordereau.reports import (
    agencies,
    billing,
    cancellations,
    exposure,
    exposure_movement,
    home_exposure,
    large_losses,
    loss_run,
    receivables,
    sql_functions,
    transactions,
    trucking,
)
from bordereau.sources import catalog
from bordereau.streaming import alerts, live_tables

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        extracts.flatten_insured_accounts,
        extracts.shred_payplan_installments,
        extracts.shred_mixed_arrays,
        extracts.shred_scalar_arrays,
        extracts.shred_property_coverages,
        extracts.expand_sibling_arrays,
        extracts.align_drifted_types,
        extracts.landed_policy_headlines,
        fee_table.upsert_with_new_columns,
        home_premium.home_premium_from_documents,
        load_log.last_load_log,
        policy_load.ingest_policy_documents,
        policy_load.ingest_policy_files,
        landing_load.load_landing_folder,
        backfill.backfill_new_columns,
        backfill.declare_stored_members,
        document_purge.purge_and_reload_documents,
        document_purge.purge_stored_documents,
        purge.purge_policy_keys,
        quarantine.quarantine_invalid_documents,
        submissions.ingest_submission_metrics,
        submissions.patch_merge_submissions,
        submissions.clean_submission_values,
        submissions.submission_field_accuracy,
        submissions.ingest_submission_files,
        current.primary_contacts,
        current.lapsed_policies,
        current.current_status_conflicts,
        history.transaction_validity_intervals,
        history.merge_keep_newest,
        history.month_end_policy_snapshots,
        history.out_of_sequence_survivors,
        history.coverage_lapse_gaps,
        history.policy_lineage,
        directory.policy_term_directory,
        records.rebuild_nested_records,
        book.store_policy_book,
        changes.coverage_change_log,
        earning.earned_premium,
        earning.unearned_premium,
        earning.daily_earned_premium,
        earning.earned_premium_catch_up,
        fees.fee_income,
        in_force.in_force_premium,
        losses.incurred_and_paid_losses,
        losses.losses_without_premium_activity,
        tie_out.register_coverage_tie_out,
        vocabulary.harmonize_report_codes,
        written.written_premium_by_range,
        ledgers.resolve_billing_term_numbers,
        ledgers.reconciliation_ledger,
        matching.net_zero_reversals,
        matching.duplicate_billing_postings,
        variance.reconciliation_summary,
        variance.premium_variance_by_policy,
        agency_production.refresh_report_periods,
        close.month_end_close,
        experience.experience_report,
        experience.experience_control_totals,
        experience.experience_breakdown,
        policy_experience.policy_experience_upkeep,
        premium_ledger.balanced_premium_ledger,
        claim_archive.quarterly_loss_comparison,
        premium_loss.premium_loss_report,
        reconcile.reconcile_policy_billing,
        register.transaction_register,
        home_register.home_transaction_register,
        restatements.report_restatements,
        agencies.active_policies_by_agency,
        billing.commission_transactions,
        billing.zero_balance_accounts,
        billing.accounts_with_latest_term,
        billing.statement_fee_totals_sql,
        cancellations.pending_cancellation_calls,
        cancellations.cancelled_policy_extract,
        exposure.cat_exposure_detail,
        exposure.cat_exposure_by_vehicle,
        exposure.cat_exposure_ended,
        exposure.top_exposure_postal_codes,
        exposure_movement.cat_exposure_movement,
        home_exposure.home_property_exposure,
        loss_run.claim_loss_run,
        large_losses.large_loss_coverages,
        receivables.receivables_aging,
        transactions.daily_transactions,
        transactions.pending_signatures,
        transactions.status_timeline,
        transactions.daily_transaction_listing,
        trucking.trucking_premium_statement,
        trucking.trucking_policy_profile,
        trucking.prorated_truck_count,
        trucking.trucking_statement_as_printed,
        sql_functions.trucking_rollforward_sql,
        audits.duplicate_key_audit,
        audits.orphan_row_audit,
        documents.document_schema_drift,
        documents.find_text_in_documents,
        profile.profile_vehicle_columns,
        cancellation_risk.cancellation_risk_model,
        claims.loss_development_triangle,
        claims.approx_claim_size_quantiles,
        reserves.chain_ladder_reserves,
        portfolio.agency_scorecard,
        portfolio.renewal_retention,
        portfolio.quote_to_bind_funnel,
        portfolio.approx_policy_counts,
        live_tables.stream_document_upserts,
        live_tables.stream_daily_premium,
        live_tables.stream_open_cancellation_notices,
        live_tables.stream_ledger_variance,
        live_tables.stream_billing_dedupe,
        alerts.stream_unmatched_postings,
        catalog.publish_stored_tables,
    )
}
