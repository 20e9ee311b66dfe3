"""Compare approximate aggregates with exact results, and evaluate the risk model on held-out policy terms."""

from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path
from statistics import fmean

import pytest

from bordereau.analytics.cancellation_risk import cancellation_risk_model
from bordereau.analytics.claims import QUANTILES, approx_claim_size_quantiles
from bordereau.analytics.portfolio import approx_policy_counts
from tests.odd_book import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_input_tables,
)

POLICY_COUNTS_SQL = """
    SELECT ['state_month', 'month', '', 'all'][grouping(period_start, policy_state) + 1], name, period_start,
           policy_state, count(DISTINCT policy_number)
    FROM (SELECT *, date_trunc('month', txn_date)::DATE AS period_start, left(policy_number, 2) AS policy_state
          FROM policy_versions)
    JOIN vehicle_coverages USING (policy_ref)
    WHERE txn_status = 'Committed' AND name IS NOT NULL AND policy_number IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY name, ROLLUP (period_start, policy_state)
"""
CLAIM_SIZES_SQL = """
    SELECT state, cov_code, list(size ORDER BY size)
    FROM (SELECT state, cov_code, sum(CASE maps_to WHEN 'P' THEN amount WHEN '1' THEN -amount END) AS size
          FROM claim_ledger JOIN code_lists ON code_type = 'FINANCIAL_TYPE' AND code = opr_type
          WHERE claim_number IS NOT NULL AND sup_valid = '1' AND rev_trans_flg = '0'
            AND coalesce(approval_status, 'A') = 'A'
          GROUP BY claim_number, state, cov_code)
    WHERE size > 0
    GROUP BY ALL
"""
SCORED_TERMS_SQL = """
    WITH taken AS (
        SELECT *, coalesce(bool_or(txn_type = 'Cancellation') OVER (PARTITION BY policy_number), false) AS cancelled
        FROM policy_versions
        WHERE txn_status = 'Committed' AND product = 'Personal Auto' AND policy_number IS NOT NULL
    )
    SELECT policy_number, effective_date, cancelled
    FROM taken
    WHERE txn_type IN ('NEW', 'Policy', 'Renewal') AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY txn_number NULLS LAST, policy_ref) = 1
        AND effective_date >= DATE '2024-09-01'
"""


@pytest.fixture(scope="module", params=["sample", "odd"])
def source(request, spark, sample_folder, tmp_path_factory):
    if request.param == "sample":
        return str(sample_folder / "sf0.1")
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=2)
    )


def test_approx_policy_counts_are_within_tolerance(spark, source):
    exact = {row[:-1]: row[-1] for row in run_sql(source, POLICY_COUNTS_SQL)[1]}
    estimates = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(approx_policy_counts(spark, source))
    }
    assert estimates == pytest.approx(exact, rel=0.03)


def test_approx_claim_quantiles_are_within_one_rank_of_exact(spark, source):
    exact = {
        (state, coverage): sizes
        for state, coverage, sizes in run_sql(source, CLAIM_SIZES_SQL)[1]
    }
    rows = collect_sorted_rows(approx_claim_size_quantiles(spark, source))
    assert {row[:2] for row in rows} == set(exact)
    for state, coverage, claim_count, max_size, *estimates in rows:
        sizes = exact[state, coverage]
        assert (claim_count, max_size) == (len(sizes), sizes[-1])
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert any(
                size == estimate and abs(rank - quantile * claim_count) <= 1
                for rank, size in enumerate(sizes, 1)
            )


def test_risk_model_scores_every_term_after_training_cutoff(spark, source, target):
    scored_rows = collect_sorted_rows(
        cancellation_risk_model(spark, source, target=target)
    )
    assert_same_rows(
        [row[:-1] for row in scored_rows], run_sql(source, SCORED_TERMS_SQL)[1]
    )
    assert all(0 <= row[-1] <= 1 for row in scored_rows)
    assert len(list(Path(target).glob("cancellation_risk-*/metadata"))) == 1


def test_risk_model_auc_and_calibration_on_completed_terms(spark, sample_folder):
    scored_rows = cancellation_risk_model(spark, str(sample_folder / "sf0.1")).collect()
    completed_terms = [
        term for term in scored_rows if term.effective_date < date(2025, 1, 15)
    ]
    retained_risks = sorted(term.risk for term in completed_terms if not term.cancelled)
    doubled_ranks = (
        bisect_left(retained_risks, term.risk) + bisect_right(retained_risks, term.risk)
        for term in completed_terms
        if term.cancelled
    )
    assert len(completed_terms) >= 1000
    assert fmean(doubled_ranks) / (2 * len(retained_risks)) >= 0.65
    assert fmean(term.risk for term in completed_terms) == pytest.approx(
        1 - len(retained_risks) / len(completed_terms), abs=0.06
    )


@pytest.mark.parametrize("past_outcomes", [[], [False], [False, True]])
def test_risk_score_has_no_target_leakage(spark, book, past_outcomes):
    terms = [("2024-01-01", outcome) for outcome in past_outcomes] + [
        ("2025-01-01", False),
        ("2025-01-01", True),
    ]
    base_version = {"product": "Personal Auto", "txn_status": "Committed"}
    versions = [
        base_version
        | {
            "policy_ref": f"{index}{txn_type}",
            "policy_number": str(index),
            "effective_date": day,
            "txn_type": txn_type,
        }
        for index, (day, cancelled) in enumerate(terms)
        for txn_type in ["NEW", "Cancellation"][: 1 + cancelled]
    ]
    scored_df = cancellation_risk_model(spark, book(policy_versions=versions))
    (_, retained_risk), (_, cancelled_risk) = collect_sorted_rows(
        scored_df, "cancelled", "risk"
    )
    assert 0 <= retained_risk == cancelled_risk <= 1
