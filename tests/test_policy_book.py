"""Tests for the bucketed policy book (versions, vehicles and coverage lines) and joins prefiltered by Bloom filters."""

import re
from pathlib import Path

import pytest

from bordereau.accounting.figures import build_book_figures
from bordereau.defaults import AS_OF
from bordereau.jobs import JOBS
from bordereau.operators import key_filter
from bordereau.operators.key_filter import KeyFilter
from bordereau.operators.periods import calendar_month
from bordereau.operators.skew import HOT_KEY_ROWS_SETTING
from bordereau.plans.experience import experience_report
from bordereau.policies.book import BOOK_TABLES, PolicyBook, store_policy_book
from bordereau.policies.changes import coverage_change_log, find_coverage_changes
from bordereau.session import clone_session
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_table, read_tables
from tests.support import get_query_plan, collect_sorted_rows, count_shuffled_rows

VEHICLE_KEY = ["policy_ref", "unit_id"]


@pytest.fixture(scope="module")
def session(spark):
    return clone_session(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "1000"},
    )


@pytest.fixture(scope="module")
def source(sample_folder):
    return str(sample_folder / "sf0.01")


@pytest.fixture(scope="module")
def stored(session, source, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("the book"))
    store_policy_book(session, source, folder, "sample_book")
    return folder


def test_catalog_tables_match_source_and_are_readable_from_new_session(
    spark, source, stored
):
    new_session = spark.newSession()
    for name in BOOK_TABLES:
        catalog_df = read_table(new_session, "catalog:sample_book", name)
        source_df = read_table(new_session, source, name)
        assert (
            catalog_df.exceptAll(source_df).isEmpty()
            and catalog_df.count() == source_df.count()
        )


def test_book_tables_join_without_shuffle_when_auto_broadcast_is_disabled(
    session, stored
):
    plans = []

    def join_and_record_plan(partition):
        lines_df = partition.lines.select(*VEHICLE_KEY, "name")
        vehicles_df = partition.vehicles.select(*VEHICLE_KEY, "model_year")
        joined_df = partition.with_versions(
            lines_df.join(vehicles_df, VEHICLE_KEY)
        ).select(*VEHICLE_KEY, "name", "model_year", "policy_number")
        plans.append(get_query_plan(joined_df))
        return joined_df

    versions_df, vehicles_df, lines_df = read_tables(session, stored, *BOOK_TABLES)
    expected_count = (
        lines_df.join(vehicles_df, VEHICLE_KEY).join(versions_df, "policy_ref").count()
    )
    assert (
        PolicyBook(session, stored).combine(join_and_record_plan).count()
        == expected_count
    )
    non_fleet_plan, fleet_plan = plans
    assert (
        non_fleet_plan.count("SortMergeJoin") == 2 and "Exchange" not in non_fleet_plan
    )
    assert "BroadcastHashJoin" in fleet_plan and not re.search(
        r"hashpartitioning\(policy_ref#\d+, \d", fleet_plan
    )


def test_fleet_rows_span_multiple_files_and_non_fleet_buckets_have_one_file_each(
    session, stored
):
    bucketing = (
        get_output_table(session, stored, "vehicle_coverages").describe().clusters
    )
    non_fleet_files, fleet_files = (
        list(Path(stored).glob(f"vehicle_coverages/is_fleet={flag}/*.parquet"))
        for flag in (0, 1)
    )
    assert len(non_fleet_files) == bucketing.count and len(fleet_files) > 1
    policy_refs = [
        row.policy_ref
        for row in session.read.parquet(str(non_fleet_files[0])).collect()
    ]
    assert policy_refs == sorted(policy_refs)


def test_written_premium_from_catalog_book_matches_source_without_shuffling_lines(
    spark, source, stored
):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bucketed_df, baseline_df = (
        JOBS["written_premium_by_range"](session, location)
        for location in ("catalog:sample_book", source)
    )
    assert "hashpartitioning(policy_ref" not in get_query_plan(
        bucketed_df
    ) and collect_sorted_rows(bucketed_df) == collect_sorted_rows(baseline_df)


def test_experience_report_from_book_matches_source_without_shuffling_lines(
    spark, session, source, stored
):
    assert collect_sorted_rows(
        experience_report(session, source, book=stored)
    ) == collect_sorted_rows(experience_report(spark, source))
    month = calendar_month(AS_OF)
    plan_nodes = get_query_plan(
        build_book_figures(PolicyBook(session, stored), [month], [month.period_end])
    ).splitlines()
    (scan_index,) = (
        index for index, node in enumerate(plan_nodes) if "Bucketed: true" in node
    )
    assert "vehicle_coverages" in plan_nodes[scan_index] and not any(
        "Exchange" in node for node in plan_nodes[:scan_index]
    )


def test_change_log_reads_only_the_book_and_filters_by_policy_list(
    session, stored, tmp_path
):
    full_log_df = coverage_change_log(session, "no input is read", stored)
    policy_numbers_df = full_log_df.select("policy_number").where(
        "crc32(policy_number) % 5 = 0"
    )
    policy_numbers_df.union(session.sql("VALUES 'unknown', NULL")).write.parquet(
        str(tmp_path / "listed")
    )
    filtered_log_df = coverage_change_log(
        session, "no input is read", stored, str(tmp_path / "listed")
    )
    assert (
        collect_sorted_rows(filtered_log_df)
        == collect_sorted_rows(
            full_log_df.join(policy_numbers_df, "policy_number", "left_semi")
        )
        != []
    )
    assert (
        get_query_plan(find_coverage_changes(PolicyBook(session, stored))).count(
            "Bucketed: true"
        )
        == 2
    )


def test_incomplete_book_raises_file_not_found(session, target):
    get_output_table(session, target, "vehicles").replace(session.range(1))
    with pytest.raises(FileNotFoundError, match="no complete policy book"):
        PolicyBook(session, target)


@pytest.mark.parametrize(
    ("method", "how"), [("matching", "left_semi"), ("others", "left_anti")]
)
def test_key_filter_with_few_keys_reduces_shuffle_and_matches_plain_join(
    session, source, method, how
):
    versions_df, lines_df = read_tables(
        session, source, "policy_versions", "vehicle_coverages"
    )
    keys_df = versions_df.where("crc32(policy_number) % 100 = 1").select("policy_ref")
    filtered_df = getattr(KeyFilter(keys_df), method)(lines_df)
    baseline_df = lines_df.join(keys_df, "policy_ref", how)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(baseline_df) != []
    assert count_shuffled_rows(filtered_df) < count_shuffled_rows(baseline_df) / 5


@pytest.mark.parametrize("words", [1, 2**21], ids=["crowded", "roomy"])
def test_key_filter_is_exact_for_nulls_duplicates_and_mismatched_key_types(
    session, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    df = session.range(600).selectExpr(
        "int(nullif(id % 300, 0)) AS `the key`", "string(id % 2) AS part"
    )
    row_filter = KeyFilter(
        session.range(400).selectExpr("nullif(id % 100, 0) AS `the key`", "'0' AS part")
    )
    expected = [(key or None, "0") for key in range(0, 100, 2) for _ in range(2)]
    assert collect_sorted_rows(row_filter.matching(df)) == expected
    assert collect_sorted_rows(row_filter.others(df)) == [
        row for row in collect_sorted_rows(df) if row not in expected
    ]


def test_empty_key_filter_matches_no_rows(session):
    empty_filter = KeyFilter(session.range(0))
    assert (
        empty_filter.matching(session.range(3)).count(),
        empty_filter.others(session.range(3)).count(),
    ) == (0, 3)
