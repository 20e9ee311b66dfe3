"""Tests for the persisted finance reports and the month-end close."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from bordereau.ingest.policy_load import ingest_policy_documents
from bordereau.operators.periods import ADHOC
from bordereau.plans import close, register
from bordereau.plans.agency_production import refresh_report_periods
from bordereau.plans.close import month_end_close
from bordereau.plans.experience import (
    CONTROL_MEASURES,
    experience_breakdown,
    experience_control_totals,
    experience_report,
)
from bordereau.plans.home_register import home_transaction_register
from bordereau.plans.register import REGISTER_SCHEMA, transaction_register
from bordereau.plans.restatements import report_restatements
from bordereau.sources.catalog import register_stored_views
from bordereau.sources.store import StoredTable
from tests.support import collect_sorted_rows
from tests.worked import documents, finance


@pytest.fixture(scope="module")
def source(sample_folder):
    return str(sample_folder / "sf0.001")


@pytest.fixture(scope="module")
def closed(spark, source, tmp_path_factory):
    """Run an ad hoc close that fails at reconciliation, retry it, and return the output path and the retry's log."""
    target = str(tmp_path_factory.mktemp("close"))

    def fail(*_, **__):
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(close, "reconcile_policy_billing", fail)
        month_end_close(spark, source, run_kind=ADHOC, target=target)
    with pytest.MonkeyPatch.context() as patch:
        for completed_step in (
            "transaction_register",
            "premium_loss_report",
            "experience_report",
        ):
            patch.setattr(close, completed_step, fail)
        return target, month_end_close(spark, source, run_kind=ADHOC, target=target)


def test_resumed_close_logs_each_stored_table_once(spark, closed):
    target, log_df = closed
    tables = {
        name: StoredTable(spark, f"{target}/{name}").read()
        for (name,) in collect_sorted_rows(log_df, "table_name")
    }
    assert {name: len(df.columns) for name, df in tables.items()} == {
        "transaction_register": 16,
        "premium_loss_report": 13,
        "experience_report": 27,
        "experience_breakdown": 27,
        "only_in_policy": 19,
        "only_in_billing": 19,
    }
    assert collect_sorted_rows(log_df, "table_name", "row_count") == [
        (name, df.count()) for name, df in tables.items()
    ]
    assert collect_sorted_rows(log_df.select("run_new_york").distinct()) == [
        ("2025-07-15 08:00:00",)
    ]


def test_ad_hoc_breakdown_is_excluded_from_report(spark, source, closed):
    breakdown_df = StoredTable(spark, f"{closed[0]}/experience_breakdown").read()
    report_df = StoredTable(spark, f"{closed[0]}/experience_report").read()
    assert collect_sorted_rows(breakdown_df) == collect_sorted_rows(
        experience_breakdown(spark, source, run_kind=ADHOC)
    )
    assert collect_sorted_rows(breakdown_df.select("period_end").distinct()) == [
        ("2025-07-15",)
    ]
    assert report_df.where("period_end = DATE'2025-07-15'").isEmpty()


def test_premium_loss_and_experience_reports_match_for_closed_month(spark, closed):
    dimension_columns = (
        "company",
        "policy_type",
        "policy_state",
        "coverage",
        "rundate",
        "runtime",
    )
    premium_loss_df, experience_df = (
        StoredTable(spark, f"{closed[0]}/{name}")
        .read()
        .where("reporting_period = 'June 2025' AND netwritten != 0")
        for name in ("premium_loss_report", "experience_report")
    )
    premium_loss_rows = collect_sorted_rows(
        premium_loss_df, *dimension_columns, "netwritten", "commission"
    )
    assert premium_loss_rows
    assert premium_loss_rows == collect_sorted_rows(
        experience_df.where("date_range = 1"),
        *dimension_columns,
        "netwritten",
        "commission",
    )


def test_control_totals_match_stored_report_sums(spark, closed):
    report_rows = StoredTable(spark, f"{closed[0]}/experience_report").read().collect()
    totals = experience_control_totals(
        spark, "no input is read", target=closed[0]
    ).collect()
    assert [row.checked for row in totals] == [True] * 3 + [False] * 3
    for row in totals:
        period_rows = [
            r
            for r in report_rows
            if (r.reporting_period, r.date_range)
            == (row.reporting_period, row.date_range)
        ]
        assert row.row_count == len(period_rows)
        for measure in CONTROL_MEASURES:
            assert row[measure] == (
                sum(r[measure] for r in period_rows) if row.checked else None
            )


def test_refresh_overwrites_only_open_reporting_months(spark, source, target):
    experience_report(spark, source, as_of=date(2025, 1, 10), target=target)
    report_df = experience_report(
        spark, source, as_of=date(2025, 2, 10), breakdown="scheduled", target=target
    )
    assert collect_sorted_rows(
        report_df.select("reporting_month", "rundate").distinct()
    ) == [
        ("2024-12-01", "01/10/2025"),
        ("2025-01-01", "02/10/2025"),
        ("2025-02-01", "02/10/2025"),
    ]
    january_df = report_df.where("reporting_period = 'January 2025' AND date_range = 1")
    assert collect_sorted_rows(
        StoredTable(spark, f"{target}/experience_breakdown").read()
    ) == collect_sorted_rows(january_df)


def test_failed_register_run_preserves_previous_table(
    spark, source, target, monkeypatch
):
    rows_before = collect_sorted_rows(
        transaction_register(spark, source, months=2, target=target), "startdate"
    )
    assert set(rows_before) == {("2025-06-01",), ("2025-07-01",)}
    original_register_rows = register.register_rows
    monkeypatch.setattr(
        register,
        "register_rows",
        lambda *args: original_register_rows(*args).where(
            "raise_error('stop') IS NULL"
        ),
    )
    with pytest.raises(Exception, match="stop"):
        transaction_register(spark, source, target=target)
    assert (
        collect_sorted_rows(
            StoredTable(spark, f"{target}/transaction_register").read(), "startdate"
        )
        == rows_before
    )


def test_register_preserves_amounts_beyond_double_precision(spark, book):
    source = book(
        policy_versions=[
            finance.VERSIONS[1] | {"annual_premium": "1234567890123456.78"}
        ]
    )
    assert transaction_register(spark, source).first().inforce_prem == Decimal(
        "1234567890123456.78"
    )


def test_gap_between_refreshes_skips_no_months(spark, book, target):
    days = ("2025-06-20", "2025-08-20", "2025-11-20")
    versions = [
        {"txn_status": "Committed", "txn_date": day, "last_updated_on": day}
        for day in days
    ]
    report_df = refresh_report_periods(
        spark, book(policy_versions=versions), as_of=date(2025, 12, 1), target=target
    )
    assert collect_sorted_rows(report_df, "period_start") == [
        ("2025-06-01",),
        ("2025-08-01",),
        ("2025-11-01",),
    ]


def test_home_register_reads_ingested_documents_through_registered_views(
    spark, book, target
):
    ingest_policy_documents(
        spark, book(**documents.HISTORY_TABLES), target=f"{target}/tables", load_cuts=()
    )
    register_df = home_transaction_register(
        spark, "no input is read", f"{target}/tables", target=target
    )
    assert (
        collect_sorted_rows(register_df)
        == documents.CASES["home_transaction_register"].rows
    )
    assert collect_sorted_rows(
        spark.sql("SELECT Code FROM home_versions_FeesAndTaxes")
    ) == [("B",), ("FASTFEE",)]

    assert register_stored_views(spark, target) == ["home_transaction_register"]
    stored_df = spark.sql("SELECT * FROM home_transaction_register")
    assert stored_df.schema == StructType.fromDDL(REGISTER_SCHEMA)
    assert collect_sorted_rows(
        stored_df, "policytype", "policynumber", "transaction_eff_date"
    ) == [("AVHO", "2", "02/10/2025")]
    with pytest.raises(FileNotFoundError):
        home_transaction_register(
            spark, "no input is read", f"{target}/elsewhere", target=target
        )
    assert stored_df.count() == 1


def test_stored_report_snapshot_is_unchanged_by_restatement(spark, book, target):
    report_restatements(
        spark,
        book(**finance.LATE_BOOKING_TABLES),
        as_of=date(2025, 6, 10),
        target=target,
    )
    restatements_df = report_restatements(spark, book(), target=target)
    assert collect_sorted_rows(restatements_df) == [
        ("2025-01-01", "AV", "UMB", 365, 0, -365, "restated")
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT netwritten FROM written_premium_20250610")
    ) == [(365,)]
