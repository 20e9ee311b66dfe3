"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from bordereau.accounting.earning import calculate_earned_premium
from bordereau.jobs import JOBS
from bordereau.operators.periods import trailing_months
from bordereau.quality import documents
from bordereau.reports import exposure
from bordereau.sources import tables
from bordereau.sources.scratch import materialize_sized
from bordereau.sources.tables import read_tables
from tests.support import get_query_plan, collect_sorted_rows

LAZY_PACKAGES = ("accounting", "policies", "quality", "reconciliation", "reports")
ROW_LEVEL_JOBS = (
    "align_drifted_types",
    "cancelled_policy_extract",
    "daily_transactions",
    "expand_sibling_arrays",
    "pending_cancellation_calls",
    "primary_contacts",
    "shred_mixed_arrays",
    "shred_property_coverages",
)


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture(scope="module")
def source(sample_folder):
    return str(sample_folder / "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        name
        for name, job in JOBS.items()
        if job.__module__.split(".")[1] in LAZY_PACKAGES
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(session, source, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow",
        get_query_plan(JOBS[job](session, source)),
    )


@pytest.mark.parametrize("job", ROW_LEVEL_JOBS)
def test_row_level_job_has_no_hash_shuffle_and_parses_json_at_most_once(
    session, source, job
):
    plan = get_query_plan(JOBS[job](session, source))
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("from_json(") <= 1


def test_additional_periods_add_no_scans_or_shuffles(session, source):
    input_dfs = read_tables(session, source, "policy_versions", "vehicle_coverages")
    plans = [
        get_query_plan(
            calculate_earned_premium(
                *input_dfs, trailing_months(date(2025, 7, 1), num_months)
            )
        )
        for num_months in (1, 24)
    ]
    assert [(plan.count("FileScan"), plan.count("Exchange")) for plan in plans] == [
        (2, 4),
        (2, 4),
    ]


def test_bucketed_tables_are_joined_without_a_shuffle(session, source):
    table_names = ("policy_versions", "vehicle_coverages", "code_lists")
    session.sql("CREATE DATABASE bucketed")
    for name, df in zip(table_names, read_tables(session, source, *table_names)):
        df.write.bucketBy(4, df.columns[0]).saveAsTable(f"bucketed.{name}")
    assert "hashpartitioning(policy_ref" in get_query_plan(
        JOBS["written_premium_by_range"](session, source)
    )
    assert "hashpartitioning(policy_ref" not in get_query_plan(
        JOBS["written_premium_by_range"](session, "catalog:bucketed")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(session, source):
    plan = get_query_plan(JOBS["written_premium_by_range"](session, source))
    (scan,) = (line for line in plan.splitlines() if "policy_versions.parquet" in line)
    assert "EqualTo(txn_status,Committed)" in scan
    assert "LessThan(txn_effective_date,2025-08-01)" in scan
    assert "payplan_json" not in scan


def test_code_lists_are_broadcast_only_below_size_threshold(
    session, source, monkeypatch
):
    assert "Broadcast" in get_query_plan(
        JOBS["pending_cancellation_calls"](session, source)
    )
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_query_plan(
        JOBS["pending_cancellation_calls"](session, source)
    )


@pytest.fixture
def whole_plan(session, source, monkeypatch):
    """Return a function that concatenates a job's final plan with the plans of its intermediate writes and checkpoints."""
    plans, df_class = [], type(session.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or original_write(df)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    return lambda job: get_query_plan(JOBS[job](session, source)) + "".join(plans)


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("cat_exposure_detail", {"vehicles": 1, "vehicle_coverages": 1}),
        ("cat_exposure_by_vehicle", {"vehicles": 1, "vehicle_coverages": 1}),
        ("cat_exposure_ended", {"vehicles": 1, "vehicle_coverages": 1}),
        ("cat_exposure_movement", {"vehicles": 1, "vehicle_coverages": 1}),
        ("claim_loss_run", {"claim_ledger": 1, "vehicle_coverages": 1}),
        (
            "experience_report",
            {"policy_versions": 2, "vehicle_coverages": 1, "claim_ledger": 1},
        ),
        ("reconcile_policy_billing", {"policy_versions": 3, "billing_transactions": 2}),
    ],
)
def test_large_tables_have_no_redundant_scans(whole_plan, job, scans):
    plan = whole_plan(job)
    assert {name: plan.count(f"/{name}.parquet") for name in scans} == scans


def test_experience_report_scans_and_shuffles_coverage_lines_once(whole_plan):
    plan_nodes = whole_plan("experience_report").splitlines()
    (scan_index,) = (
        index
        for index, node in enumerate(plan_nodes)
        if "vehicle_coverages.parquet" in node
    )
    root_index = max(
        index for index in range(scan_index) if "Physical Plan" in plan_nodes[index]
    )
    assert sum("Exchange" in node for node in plan_nodes[root_index:scan_index]) == 1


@pytest.mark.parametrize("job", ["document_schema_drift", "find_text_in_documents"])
def test_documents_are_scanned_once_without_python_udfs_or_joins(whole_plan, job):
    plan = whole_plan(job)
    assert plan.count("policy_documents.parquet") == 1 and not re.search(
        "Python|InArrow|Join", plan
    )


@pytest.fixture
def stored_on_the_way(monkeypatch):
    """Capture the intermediate DataFrames materialized by the exposure reports and document traversal jobs."""
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize_sized(df))
        return materialized_dfs[-1]

    for module in (exposure, documents):
        monkeypatch.setattr(module, "materialize_sized", materialize_and_record)
    return materialized_dfs


@pytest.mark.parametrize(
    "job", ["cat_exposure_detail", "cat_exposure_by_vehicle", "cat_exposure_ended"]
)
def test_exposure_materializes_only_vehicles_of_reported_policies(
    session, source, stored_on_the_way, job
):
    reported_policies = set(
        collect_sorted_rows(JOBS[job](session, source), "policy_number")
    )
    (vehicles_df,) = stored_on_the_way
    assert (
        reported_policies
        and set(collect_sorted_rows(vehicles_df, "policy_number")) == reported_policies
    )


def test_schema_drift_materializes_one_row_per_path_and_type_not_per_value(
    session, source, stored_on_the_way
):
    drift_df = JOBS["document_schema_drift"](session, source)
    assert [counts_df.count() for counts_df in stored_on_the_way] == [drift_df.count()]
