"""Tests for control totals collected during a write."""

from decimal import Decimal

import pytest

from bordereau.plans import experience
from bordereau.plans.premium_ledger import balanced_premium_ledger
from bordereau.sources import controls
from bordereau.sources.controls import ControlTotals, ControlTotalError, ObservedTotals
from bordereau.sources.description import by_column
from bordereau.sources.store import get_output_table
from tests.support import collect_sorted_rows
from tests.worked.finance import FINANCE_TABLES, VERSIONS

SUM_AGGREGATE = {"total": "coalesce(sum(id), 0)"}


@pytest.fixture
def table(spark, target):
    return get_output_table(spark, target, "report")


def test_control_totals_trigger_no_extra_spark_job(spark, table):
    input_totals = ObservedTotals(spark.range(10), SUM_AGGREGATE)
    spark.sparkContext.setJobGroup("controlled write", "")
    try:
        table.replace(
            input_totals.rows.selectExpr("id", "id % 2 AS part"),
            by_column("part"),
            controls=ControlTotals(SUM_AGGREGATE, input_totals),
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert table.describe().totals == {"row_count": "10", "total": "45"}
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("controlled write"))
        == 1
    )


def test_control_total_mismatch_preserves_existing_table(spark, table):
    table.replace(
        spark.range(3),
        controls=ControlTotals(
            SUM_AGGREGATE, {"row_count": 3, "total": Decimal("3.00")}
        ),
    )
    with pytest.raises(
        ControlTotalError, match="row_count is 0, not 5; total is 0, not 10"
    ):
        table.replace(
            spark.range(0),
            controls=ControlTotals(SUM_AGGREGATE, {"row_count": 5, "total": 10}),
        )
    assert (
        collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
        and table.describe().totals["total"] == "3"
    )


def test_totals_are_recomputed_when_input_is_observed_twice(spark, table):
    input_totals = ObservedTotals(
        spark.range(100).selectExpr("-id AS id"), SUM_AGGREGATE
    )
    # A sort samples its input first, so the rows are observed twice, as they would be on a stage retry.
    table.replace(
        input_totals.rows.orderBy("id"),
        controls=ControlTotals(SUM_AGGREGATE, input_totals),
    )
    assert (
        input_totals.observed() == {"total": -2 * 4950}
        and table.describe().totals["total"] == "-4950"
    )


def test_ledger_is_read_once_and_preserved_on_duplicate_policy_version(
    spark, book, target, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(controls, "_count", None)
        original_rows = collect_sorted_rows(
            balanced_premium_ledger(spark, book(**FINANCE_TABLES), target)
        )
    source_with_duplicate = book(
        **FINANCE_TABLES
        | {"policy_versions": [*FINANCE_TABLES["policy_versions"], VERSIONS[0]]}
    )
    with pytest.raises(
        ControlTotalError, match="lines is 4, not 3; premium is 930.00, not 565.00"
    ):
        balanced_premium_ledger(spark, source_with_duplicate, target)
    assert (
        collect_sorted_rows(get_output_table(spark, target, "premium_ledger").read())
        == original_rows
    )


def test_experience_report_is_not_published_when_totals_do_not_reconcile(
    spark, book, target, monkeypatch
):
    report_df = experience.experience_report(
        spark, book(**FINANCE_TABLES), target=target
    )
    table = get_output_table(spark, target, experience.EXPERIENCE_TABLE)
    original_rows = collect_sorted_rows(report_df)
    assert table.describe().totals["netwritten_2025_06"] == "200.00"
    without_january_df = report_df.where("period_end != DATE'2025-02-01'")
    monkeypatch.setattr(experience, "experience_rows", lambda *_: without_january_df)
    with pytest.raises(
        ControlTotalError, match="year_less_months_2025_06 is 365.00, not 0"
    ):
        experience.experience_report(spark, "no input is read", target=target)
    assert collect_sorted_rows(table.read()) == original_rows
