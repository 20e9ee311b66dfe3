"""Streaming jobs that maintain the live tables.

Each ``track_`` function builds the streaming queries that maintain a stored table from input streams. Each ``stream_``
job replays the input tables through one of them, stopping and restarting partway through, and returns that table.
When rerun with the same ``target``, a job resumes from its checkpoint and processes only newly added rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bordereau.functions.dates import BUSINESS_TIMEZONE, to_local_time
from bordereau.functions.money import MONEY, total
from bordereau.functions.policy_fields import (
    IS_CANCELLATION,
    IS_COMMITTED,
    IS_COMMITTED_TRIMMED,
)
from bordereau.ingest.deliveries import documents, parse_fields
from bordereau.operators.nested import extract_variant_fields
from bordereau.operators.ordering import get_latest_records
from bordereau.policies.history import EFFECTIVE_DATE_ORDER, TRANSACTION_ORDER
from bordereau.reconciliation.ledgers import (
    TERM_KEY,
    union_term_amounts,
    with_transaction_type,
)
from bordereau.reconciliation.variance import VARIANCE_EXPR, build_source_aggregates
from bordereau.reports.transactions import COMMITTED_LABEL_EXPR
from bordereau.sources.description import by_month
from bordereau.sources.store import StoredTable, get_output_table
from bordereau.sources.tables import read_codes, read_table
from bordereau.streaming.feeds import Pipeline, replay
from bordereau.streaming.sinks import append_all, append_deduplicated, upsert_aggregates

StreamWriters = list[DataStreamWriter]

POSTING_KEY = (*TERM_KEY, "endorsement", "status_reason", "premium", "time_stamp")


def track_documents(
    deliveries: DataFrame, table: StoredTable, quarantine: StoredTable
) -> StreamWriters:
    """Upsert each document's latest delivery by ``landing_id``, and quarantine rejected payloads with the reason."""
    fields = {
        "policy_number": "PolicyNumber",
        "policy_status": "PolicyStatus",
        "txn_number": ("Transaction.Number", "int"),
        "annual_premium": ("TotalPremium.AnnualPremium", MONEY),
    }
    keys = ["container", "policy_ref"]
    sections = ("PolicyNumber", "PolicyStatus", "Transaction", "TotalPremium")
    valid_df = extract_variant_fields(
        documents(deliveries, *sections), **fields
    ).select(*keys, "landing_id", *fields)
    rejected_df = parse_fields(deliveries, *sections).where("fault IS NOT NULL")
    latest_df = get_latest_records(
        valid_df, keys, ["landing_id"], deliveries=F.expr("count(*)")
    )
    return [
        upsert_aggregates(latest_df, table, ["policy_ref", "container"]),
        append_all(
            rejected_df.selectExpr(*deliveries.columns, "fault AS reason"), quarantine
        ),
    ]


def track_daily_premium(versions: DataFrame, table: StoredTable) -> StreamWriters:
    """Maintain the transaction count and written premium per booking day, client and transaction type."""
    group_columns = {
        "booking_day": F.to_date(to_local_time("txn_date", BUSINESS_TIMEZONE)),
        "client": F.col("client"),
        "transaction_type": F.expr(COMMITTED_LABEL_EXPR),
    }
    totals_df = (
        versions.where(f"{IS_COMMITTED} AND txn_date IS NOT NULL")
        .withColumns(group_columns)
        .groupBy(*group_columns)
        .agg(
            F.expr("count(*) AS transactions"),
            total("effective_premium").alias("written_premium"),
        )
    )
    return [
        upsert_aggregates(
            totals_df, table, list(group_columns), by=by_month("booking_day")
        )
    ]


def track_cancellation_notices(
    versions: DataFrame, table: StoredTable
) -> StreamWriters:
    """Maintain the latest cancellation state and the notice count for each policy."""
    state_expr = f"""if(txn_type = 'Reinstate', if({IS_COMMITTED_TRIMMED}, 'reinstated', 'rescinded'),
                                           if({IS_COMMITTED_TRIMMED}, 'cancelled', 'notice_open'))"""
    events_df = (
        versions.where("policy_number IS NOT NULL AND txn_date IS NOT NULL")
        .where(f"{IS_CANCELLATION} OR txn_type = 'Reinstate'")
        .selectExpr(
            "policy_number",
            f"{state_expr} AS state",
            "txn_date AS since",
            "txn_effective_date AS takes_effect",
            *TRANSACTION_ORDER,
        )
    )
    notice_count = F.expr("count_if(state = 'notice_open')")
    latest_df = get_latest_records(
        events_df,
        ["policy_number"],
        ["since", *TRANSACTION_ORDER],
        notices=notice_count,
    )
    return [
        upsert_aggregates(latest_df.drop(*TRANSACTION_ORDER), table, ["policy_number"])
    ]


def track_ledger_variance(
    versions: DataFrame,
    transactions: DataFrame,
    table: StoredTable,
    min_variance: float = 1,
) -> StreamWriters:
    """Maintain the terms whose ledgers differ. The streams are unioned and aggregated, so neither waits for the other."""
    totals_df = (
        union_term_amounts(versions, transactions)
        .groupBy(*TERM_KEY)
        .agg(*build_source_aggregates())
        .selectExpr("*", VARIANCE_EXPR)
    )
    return [
        upsert_aggregates(
            totals_df, table, TERM_KEY, keep=F.abs("variance") >= min_variance
        )
    ]


def track_new_postings(
    transactions: DataFrame, table: StoredTable, codes: DataFrame
) -> StreamWriters:
    """Deduplicate billing transactions and append them with their transaction type."""
    add_transaction_type = partial(with_transaction_type, codes=codes)
    return [
        append_deduplicated(
            transactions.select(*POSTING_KEY), table, add_transaction_type
        )
    ]


def stream_document_upserts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert documents into the policy table as they land, handling out-of-order arrival."""
    pipeline = partial(
        track_documents, quarantine=get_output_table(spark, target, "live_quarantine")
    )
    return _replay_and_read(
        pipeline,
        get_output_table(spark, target, "live_policies"),
        read_table(spark, source, "policy_documents"),
    )


def stream_daily_premium(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream transaction counts and written premium per booking day, client and transaction type."""
    versions = _read_versions(
        spark, source, "client", "txn_type", "txn_date", "effective_premium"
    )
    return _replay_and_read(
        track_daily_premium,
        get_output_table(spark, target, "live_daily_premium"),
        versions,
    )


def stream_open_cancellation_notices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream cancellation states, showing which notices are still open (neither rescinded nor carried out)."""
    versions = _read_versions(
        spark, source, "policy_number", "txn_type", "txn_date", *EFFECTIVE_DATE_ORDER
    )
    return _replay_and_read(
        track_cancellation_notices,
        get_output_table(spark, target, "live_cancellation_notices"),
        versions,
    )


def stream_ledger_variance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the variance between policy and billing premium per term. It clears once the lagging ledger catches up."""
    versions = _read_versions(
        spark, source, "policy_number", "effective_date", "effective_premium"
    )
    transactions = read_table(spark, source, "billing_transactions").select(
        *TERM_KEY, "premium"
    )
    return _replay_and_read(
        track_ledger_variance,
        get_output_table(spark, target, "live_ledger_variance"),
        versions,
        transactions,
    )


def stream_billing_dedupe(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each billing transaction exactly once, even though the feed can resend rows weeks later."""
    transactions = read_table(spark, source, "billing_transactions").select(
        *POSTING_KEY
    )
    pipeline = partial(track_new_postings, codes=read_codes(spark, source))
    return _replay_and_read(
        pipeline, get_output_table(spark, target, "live_postings"), transactions
    )


def _replay_and_read(
    pipeline: Pipeline, table: StoredTable, *inputs: DataFrame
) -> DataFrame:
    replay(inputs, partial(pipeline, table=table), table.work / "feeds")
    return table.read()


def _read_versions(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return read_table(spark, source, "policy_versions").select("txn_status", *columns)
