"""Tests for tables and SQL functions registered in the Spark catalog."""

from datetime import date

import pytest

from bordereau.jobs import JOBS
from bordereau.plans.claim_archive import quarterly_loss_comparison
from bordereau.reports.sql_functions import (
    register_sql_functions,
    trucking_rollforward_sql,
)
from bordereau.sources.catalog import publish_database, publish_stored_tables
from bordereau.sources.description import by_column, by_month
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_table
from tests.support import get_query_plan, collect_sorted_rows, count_scanned_partitions
from tests.test_store import make_months_df
from tests.worked import finance, upkeep


def test_new_session_reads_report_by_name_with_partition_pruning(
    spark, sample_folder, target
):
    publish_database(spark, target, "monthly")
    report_df = JOBS["refresh_report_periods"](
        spark, str(sample_folder / "sf0.001"), target=target
    )
    by_name_df = spark.newSession().sql(
        "SELECT * FROM monthly.agency_production WHERE period_start = DATE'2025-06-01'"
    )
    by_path_df = report_df.where("period_start = DATE'2025-06-01'")
    assert (
        collect_sorted_rows(by_name_df, *report_df.columns)
        == collect_sorted_rows(by_path_df)
        != []
    )
    for df in (by_name_df, by_path_df):
        assert (
            "PartitionFilters: [isnotnull(period_start" in get_query_plan(df)
            and count_scanned_partitions(df) == 1
        )


@pytest.mark.parametrize(
    ("database", "by"),
    [("by_column", by_column("month")), ("by_month", by_month("month"))],
)
def test_catalog_table_reflects_every_write_mode(spark, target, database, by):
    def read_catalog_table() -> list[tuple]:
        return collect_sorted_rows(
            spark.table(f"{database}.report").selectExpr("month(month)", "run")
        )

    table = get_output_table(spark, target, "report")
    table.replace(make_months_df(spark, 1, 1, 2), by)
    assert collect_sorted_rows(publish_stored_tables(spark, target, database)) == [
        (database, "report")
    ]
    assert read_catalog_table() == [(1, 1), (2, 1)]
    table.replace_partitions(make_months_df(spark, 2, 3), by, [date(2025, 2, 1)])
    assert read_catalog_table() == [(1, 1), (3, 2)]
    table.append(make_months_df(spark, 3, 1, 4))
    assert read_catalog_table() == [(1, 1), (1, 3), (3, 2), (4, 3)]
    table.replace(make_months_df(spark, 4, 5), by)
    assert read_catalog_table() == [(5, 4)]
    table.replace(make_months_df(spark, 5, 6).selectExpr("*", "'new' AS note"))
    assert collect_sorted_rows(spark.table(f"{database}.report")) == [
        ("2025-06-01", 5, "new")
    ]

    spark.sql(f"DROP TABLE {database}.report")
    assert publish_database(spark, target) == database and read_catalog_table() == [
        (6, 5)
    ]


def test_publish_rejects_table_name_conflict_and_database_change(spark, target):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.report")
    get_output_table(spark, target, "report").replace(spark.range(1))
    with pytest.raises(ValueError, match="not a stored one"):
        publish_database(spark, target, "taken")
    assert spark.table("taken.report").count() == 3
    assert publish_database(spark, target, "free") == "free"
    with pytest.raises(ValueError, match="published as free"):
        publish_database(spark, target, "other")


def test_archive_appends_late_movements_once_and_comparison_prunes_partitions(
    spark, book, target
):
    claims = finance.FINANCE_TABLES["claim_ledger"]
    quarterly_loss_comparison(
        spark, book(**finance.FINANCE_TABLES), target=target, database="archive"
    )
    initial_files = set(
        get_output_table(spark, target, "claim_movements").read().inputFiles()
    )
    late_movements = [
        claims[1] | {"movement_id": 10 + month, "acc_date": f"2025-0{month}-01"}
        for month in (1, 2, 5)
    ]
    comparison_df = quarterly_loss_comparison(
        spark,
        book(**finance.FINANCE_TABLES | {"claim_ledger": claims + late_movements}),
        target=target,
    )
    assert (
        collect_sorted_rows(comparison_df, "paid") == [(262,)]
        and count_scanned_partitions(comparison_df) == 2
    )
    assert initial_files < set(
        get_output_table(spark, target, "claim_movements").read().inputFiles()
    )
    assert spark.newSession().table("archive.claim_movements").count() == 8


@pytest.mark.parametrize("day", [date(2024, 2, 29), date(2025, 7, 15)])
def test_trucking_statement_function_matches_job_output(spark, sample_folder, day):
    session = spark.newSession()
    source = str(sample_folder / "sf0.01")
    register_sql_functions(session, source)
    actual_df = session.sql(f"SELECT * FROM trucking_statement(DATE'{day}')")
    for job in (
        "trucking_premium_statement",
        "trucking_policy_profile",
        "prorated_truck_count",
    ):
        expected_df = JOBS[job](session, source, day).drop("earned_text")
        assert (
            collect_sorted_rows(actual_df, *expected_df.columns)
            == collect_sorted_rows(expected_df)
            != []
        )


def test_table_and_scalar_functions_are_callable_from_sql(spark, book):
    session = spark.newSession()
    register_sql_functions(
        session,
        book(
            **finance.FINANCE_TABLES
            | {"billing_accounts": upkeep.ROLLFORWARD_TABLES["billing_accounts"]}
        ),
    )
    fees_df = session.sql(
        "SELECT fee_code, total FROM statement_fee_totals(DATE'2025-06-01', DATE'2025-07-15')"
    )
    assert collect_sorted_rows(fees_df) == [(1, 5)]
    assert collect_sorted_rows(
        session.sql(
            "SELECT account_balance(5), account_balance(6), account_balance(NULL)"
        )
    ) == [(12, 0, 0)]


def test_rollforward_plan_has_no_extra_scans_or_nested_loop_joins(spark, book):
    plan = get_query_plan(
        trucking_rollforward_sql(spark.newSession(), book(**upkeep.ROLLFORWARD_TABLES))
    )
    assert plan.count("FileScan") == 3 and "NestedLoop" not in plan


def test_persistent_functions_are_available_in_other_sessions(spark, book, target):
    source = book(**upkeep.ROLLFORWARD_TABLES)
    publish_database(spark, target, "shared")
    for name in ("policy_versions", "vehicles", "code_lists", "billing_accounts"):
        get_output_table(spark, target, name).replace(read_table(spark, source, name))
    register_sql_functions(
        spark,
        "catalog:shared",
        "trucking_statement",
        "account_balance",
        database="shared",
    )
    other_session = spark.newSession()
    other_session.sql("USE shared")
    query = "SELECT earned_total, account_balance(account_number) FROM trucking_statement(DATE'2025-01-01')"
    assert collect_sorted_rows(other_session.sql(query)) == [(10, 12)]
    with pytest.raises(ValueError, match="in the catalog"):
        register_sql_functions(spark, source, database="shared")
