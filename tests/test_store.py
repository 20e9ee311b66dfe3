"""Tests for stored table writes and merge operations."""

from datetime import date
from pathlib import Path

import pytest

from bordereau.operators.merge import (
    BUCKET_BYTES_SETTING,
    DuplicateKeyError,
    delete_keys,
    keep_greatest,
    patch_rows,
    replace_rows,
    update_rows,
    upsert,
)
from bordereau.session import with_settings
from bordereau.sources.catalog import register_stored_views
from bordereau.sources.description import by_month
from bordereau.sources.paths import SharedPath
from bordereau.sources.store import StoredTable, get_output_table
from bordereau.sources.tables import read_named_table, read_table
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark, target) -> StoredTable:
    return get_output_table(spark, target, "report")


def inject_failure(df):
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.where("raise_error('stopped') IS NULL")


def make_months_df(spark, run_id, *months):
    values_sql = ", ".join(f"(DATE'2025-{month}-01', {run_id})" for month in months)
    return spark.sql(f"VALUES {values_sql} AS t(month, run)")


def list_table_files(table: StoredTable) -> set[Path]:
    return set(Path(str(table.folder)).rglob("*.parquet"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1))


def test_replace_with_empty_df_overwrites_data_and_schema(spark, table):
    table.replace(spark.range(3))
    table.replace(spark.sql("SELECT 'x' AS name").limit(0))
    assert (table.read().dtypes, table.read().count()) == ([("name", "string")], 0)
    assert spark.read.parquet(f"{table.work}/replaced/*").count() == 3


def test_failed_writes_leave_table_unchanged(spark, table):
    table.replace(spark.range(2))
    for write in (
        table.replace,
        table.append,
        lambda df: upsert(table, spark.range(1), ["id"], lambda *_: df),
    ):
        with pytest.raises(Exception, match="stopped"):
            write(inject_failure(spark.range(5, 6, 1, 1)))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("write", "renames"), [("replace", 3), ("replace_partitions", 8)]
)
def test_write_is_atomic_when_any_rename_fails(
    spark, table, monkeypatch, write, renames
):
    original_rename = SharedPath.rename
    for successful_renames in range(renames):
        table.replace(make_months_df(spark, 1, 1, 2), by_month("month"))
        rename_calls = iter([original_rename] * successful_renames)
        with monkeypatch.context() as patch, pytest.raises(StopIteration):
            patch.setattr(
                SharedPath, "rename", lambda *paths: next(rename_calls)(*paths)
            )
            getattr(table, write)(make_months_df(spark, 2, 1, 2), by_month("month"))
        expected_run = 2 if successful_renames else 1
        assert collect_sorted_rows(table.read(), "run") == [
            (expected_run,),
            (expected_run,),
        ]
        table.replace_partitions(make_months_df(spark, 3, 3), by_month("month"))
        assert collect_sorted_rows(spark.read.parquet(str(table.folder)), "run") == [
            (expected_run,),
            (expected_run,),
            (3,),
        ]


def test_append_resolves_columns_by_name(spark, table):
    table.append(spark.sql("SELECT 1 AS a, 2 AS b"))
    table.append(spark.sql("SELECT 4 AS b, 3 AS a"))
    assert collect_sorted_rows(table.read()) == [(1, 2), (3, 4)]
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.sql("SELECT 1 AS a"))


def test_replace_partitions_keeps_closed_months_and_clears_open_months_without_rows(
    spark, table
):
    table.replace_partitions(make_months_df(spark, 1, 1, 2, 3), by_month("month"))
    january_files = {
        file for file in list_table_files(table) if "2025-01-01" in str(file)
    }
    open_months = [date(2025, 2, 1), date(2025, 3, 1)]
    with pytest.raises(Exception, match="stopped"):
        table.replace_partitions(
            inject_failure(make_months_df(spark, 2, 2)), by_month("month"), open_months
        )
    assert table.read().count() == 3
    for _ in range(2):
        table.replace_partitions(
            make_months_df(spark, 2, 2), by_month("month"), open_months
        )
    assert collect_sorted_rows(table.read()) == [("2025-01-01", 1), ("2025-02-01", 2)]
    assert january_files < list_table_files(table)


def test_replace_partitions_rejects_unpartitioned_table(spark, table):
    table.replace(make_months_df(spark, 1, 1))
    with pytest.raises(ValueError, match="not partitioned"):
        table.replace_partitions(make_months_df(spark, 1, 1), by_month("month"))


@pytest.mark.parametrize(
    ("rule", "first_row"),
    [
        (replace_rows, (1, None, None, "n")),
        (update_rows, (1, None, "o", "n")),
        (patch_rows, (1, "a", "o", "n")),
        (keep_greatest("value"), (1, "a", "o", None)),
    ],
)
def test_merge_rules_evolve_schema_and_are_idempotent(spark, table, rule, first_row):
    upsert(
        table,
        spark.sql(
            "VALUES (1, 'a', 'o'), (3, 'c', 'o'), (NULL, 'x', NULL) AS t(id, value, old)"
        ),
        ["id"],
    )
    batch_df = spark.sql(
        "VALUES (1, NULL, 'n'), (2, 'b', 'n'), (NULL, 'y', 'n') AS t(id, value, new)"
    )
    for _ in range(2):
        upsert(table, batch_df, ["id"], rule)
    assert table.read().columns == ["id", "value", "old", "new"]
    assert collect_sorted_rows(table.read()) == [
        (None, "y", None, "n"),
        first_row,
        (2, "b", None, "n"),
        (3, "c", "o", None),
    ]


def test_upsert_casts_batch_to_stored_types(spark, table):
    upsert(table, spark.sql("SELECT 1 AS id, 5L AS `a.count`, true AS flag"), ["id"])
    upsert(
        table,
        spark.sql("SELECT '1' AS id, '7.0' AS `a.count`, 'maybe' AS flag"),
        ["id"],
    )
    assert collect_sorted_rows(table.read()) == [(1, 7, None)]


@pytest.mark.parametrize("keys", ["('1'), ('1')", "(NULL), (NULL)", "('2'), ('2.0')"])
def test_upsert_rejects_duplicate_keys(spark, table, keys):
    table.replace(spark.range(1))
    with pytest.raises(DuplicateKeyError):
        upsert(table, spark.sql(f"VALUES {keys} AS t(id)"), ["id"])


def test_empty_batch_writes_nothing(spark, table):
    table.replace(spark.range(1))
    files_before = list_table_files(table)
    upsert(table, spark.range(0), ["id"])
    assert list_table_files(table) == files_before


def test_single_key_batch_reads_and_rewrites_one_bucket(spark, table):
    buckets_read = []

    def spy_update_rows(stored_df, batch_df, keys):
        buckets_read.append({Path(file).parent.name for file in stored_df.inputFiles()})
        return update_rows(stored_df, batch_df, keys)

    with with_settings(spark, {BUCKET_BYTES_SETTING: "40000"}):
        upsert(
            table,
            spark.range(8000, numPartitions=1).selectExpr(
                "id", "md5(string(id)) AS value"
            ),
            ["id"],
        )
        files_before = list_table_files(table)
        upsert(
            table,
            spark.sql("SELECT 5 AS id, 'new' AS value, 1 AS added"),
            ["id"],
            spy_update_rows,
        )
        files_after_upsert = list_table_files(table)
        delete_keys(table, spark.sql("SELECT 6 AS id"))
    assert len(table.partitions()) == 16
    assert (
        buckets_read
        == [{file.parent.name for file in files_before ^ files_after_upsert}]
        and len(buckets_read[0]) == 1
    )
    assert (
        len({file.parent for file in files_after_upsert ^ list_table_files(table)}) == 1
    )
    parquet_df = spark.read.parquet(str(table.folder))
    assert parquet_df.count() == 7999 and collect_sorted_rows(
        parquet_df.where("value = 'new' OR added = 1 OR id = 6"), "id"
    ) == [(5,)]


def test_upsert_rebuckets_table_when_buckets_exceed_size_limit(spark, table):
    upsert(
        table,
        spark.range(2000, numPartitions=1).selectExpr("id", "md5(string(id)) AS value"),
        ["id"],
    )
    with with_settings(spark, {BUCKET_BYTES_SETTING: "40000"}):
        upsert(table, spark.sql("SELECT 5 AS id, 'new' AS value"), ["id"])
    assert (
        len(table.partitions()),
        table.read().count(),
        table.read().where("value = 'new'").count(),
    ) == (4, 2000, 1)


def test_stored_tables_can_be_read_as_a_source_and_by_name(spark, table, target):
    table.replace(make_months_df(spark, 7, 1), by_month("month"))
    assert register_stored_views(spark, target, prefix="stored_") == ["stored_report"]
    for df in (
        spark.sql("SELECT * FROM stored_report"),
        read_table(spark, target, "report"),
        read_named_table(spark, f"{target}/report"),
        read_named_table(spark, "catalog:stored_report"),
    ):
        assert collect_sorted_rows(df) == [("2025-01-01", 7)]
