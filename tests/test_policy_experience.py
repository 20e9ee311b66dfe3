"""Tests for the incremental refresh of per-policy subtotals."""

from datetime import date

import pytest

from bordereau.plans import policy_experience
from bordereau.plans.policy_experience import (
    SUBTOTALS_TABLE,
    aggregate_experience_subtotals,
    refresh_policy_experience,
)
from bordereau.sources.store import get_output_table
from tests.support import collect_sorted_rows
from tests.worked import A, B
from tests.worked.finance import FINANCE_TABLES, VERSIONS

FIRST = date(2025, 7, 1)
SECOND = date(2025, 7, 15)
LATE_CLAIM_TABLES = FINANCE_TABLES | {
    "claim_ledger": [
        *FINANCE_TABLES["claim_ledger"],
        FINANCE_TABLES["claim_ledger"][0] | {"movement_id": 9},
    ]
}


@pytest.fixture
def refresh(spark, book, target):
    """Seed the subtotals as of `FIRST` and return a function that refreshes them."""

    def run_refresh(tables: dict, as_of: date) -> int:
        return refresh_policy_experience(spark, book(**tables), as_of, target)

    assert run_refresh(FINANCE_TABLES, FIRST) == 2
    return run_refresh


@pytest.fixture
def subtotals(spark, target):
    return get_output_table(spark, target, SUBTOTALS_TABLE).read


def test_recomputes_only_changed_policies_including_backdated_and_deleted_rows(
    refresh, subtotals
):
    files_before = subtotals().inputFiles()
    assert (
        refresh(FINANCE_TABLES, SECOND) == 0
        and subtotals().inputFiles() == files_before
    )

    assert refresh(LATE_CLAIM_TABLES, SECOND) == 1
    june_df = subtotals().where("period_start = DATE'2025-06-01'")
    assert collect_sorted_rows(
        june_df, "policy_number", "incurred", "refreshed_on"
    ) == [(A, 572, "2025-07-15"), (B, 0, "2025-07-01")]
    (state_totals,) = collect_sorted_rows(aggregate_experience_subtotals(june_df))
    assert state_totals == (
        "2025-06-01",
        "AV",
        "UMB",
        204,
        200,
        20.4,
        50,
        368,
        730,
        572,
        102,
    )
    assert [refresh(LATE_CLAIM_TABLES, SECOND), refresh(FINANCE_TABLES, FIRST)] == [
        0,
        0,
    ]

    assert refresh(LATE_CLAIM_TABLES | {"policy_versions": VERSIONS}, SECOND) == 1
    assert collect_sorted_rows(subtotals(), "policy_number") == [(A,), (A,)]


def test_failed_refresh_leaves_usable_subtotals_and_new_month_recomputes_all_policies(
    refresh, subtotals, monkeypatch
):
    rows_before = collect_sorted_rows(subtotals())
    august = date(2025, 8, 1)
    original_replace = policy_experience.replace_groups
    for writes_before_failure in (0, 1):
        successful_writes = iter([original_replace] * writes_before_failure)
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                policy_experience,
                "replace_groups",
                lambda *args: next(successful_writes, lambda *_: 1 / 0)(*args),
            )
            refresh(FINANCE_TABLES, august)
        assert (collect_sorted_rows(subtotals()) == rows_before) == (
            not writes_before_failure
        )
    assert refresh(FINANCE_TABLES, august) == 2
    policy_a_df = (
        subtotals()
        .where(f"policy_number = '{A}'")
        .select("period_start", "earned_prem", "unearned_prem")
    )
    assert collect_sorted_rows(policy_a_df) == [
        ("2025-07-01", 62, 306),
        ("2025-08-01", 62, 244),
    ]


def test_watch_lines_detects_coverage_changes_when_version_is_unchanged(
    spark, book, target, subtotals
):
    def run_refresh(lines: list[dict], output_path: str = target) -> int:
        source = book(**FINANCE_TABLES | {"vehicle_coverages": lines})
        return refresh_policy_experience(
            spark, source, SECOND, output_path, watch_lines=True
        )

    first_line, *other_lines = lines = FINANCE_TABLES["vehicle_coverages"]
    assert [run_refresh(lines), run_refresh(lines[::-1])] == [2, 0]
    rows_before = collect_sorted_rows(subtotals())
    corrected_lines = [
        first_line | {"effective_premium": 777, "annual_premium": 777},
        *other_lines,
    ]
    assert [
        run_refresh([first_line, first_line, *lines]),
        run_refresh(corrected_lines),
    ] == [1, 1]
    assert run_refresh(corrected_lines, f"{target} rebuilt") == 2
    assert (
        rows_before
        != collect_sorted_rows(subtotals())
        == collect_sorted_rows(
            get_output_table(spark, f"{target} rebuilt", SUBTOTALS_TABLE).read()
        )
    )
