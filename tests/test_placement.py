"""Tests that work on keyed tables scales with the size of the change, not of the table. All documents are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from bordereau.ingest.backfill import declare_stored_members
from bordereau.ingest.document_purge import (
    purge_and_reload_documents,
    purge_documents,
    purge_stored_documents,
)
from bordereau.ingest.layout import Layout, TableSpec, declare_fields
from bordereau.ingest.loader import backfill_layout, load_documents
from bordereau.ingest.members import FieldSpec, add_field_columns
from bordereau.ingest.policy_load import container_path
from bordereau.ingest.purge import purge_policy_keys
from bordereau.operators import merge
from bordereau.operators.merge import (
    BUCKET_BYTES_SETTING,
    delete_keys_from_tables,
    delete_keys,
    replace_groups,
    upsert,
)
from bordereau.session import clone_session
from bordereau.sources import store
from bordereau.sources.description import partition_by_key_hash
from bordereau.sources.store import StoredTable, get_output_table, stored_tables
from tests.support import assert_same_rows, collect_sorted_rows, count_shuffled_rows
from tests.test_ingest import ORDERS_LAYOUT, make_deliveries_df
from tests.worked import upkeep


@pytest.fixture(scope="module")
def session(spark):
    return clone_session(spark, {BUCKET_BYTES_SETTING: "3000"})


def list_data_files(folder) -> set[Path]:
    return {
        file
        for file in Path(str(folder)).rglob("*.parquet")
        if "_work" not in file.parts
    }


def find_changed_partitions(folder, action) -> list[str]:
    """Run `action` and return the table name of each partition in which it added or removed a file."""
    files_before = list_data_files(folder)
    action()
    return sorted(
        partition.parent.name
        for partition in {
            file.parent for file in files_before ^ list_data_files(folder)
        }
    )


def order(key: int, items: int = 6) -> dict:
    return {
        "id": key,
        "status": f"{key**5:x}",
        "items": [{"price": key + index} for index in range(items)],
    }


@pytest.fixture
def lines(session, target) -> StoredTable:
    table = get_output_table(session, target, "lines")
    df = session.range(0, 1800, 1, 1).selectExpr(
        "nullif(id % 300, 0) AS ref", "id AS line", "id * id AS value"
    )
    upsert(table, df, ["ref", "line"])
    assert len(table.partitions()) == 16
    return table


@pytest.fixture
def shuffled_by_write(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each partitioned write."""
    counts, original_write = [], store._write

    def count_and_write(df, folder, layout):
        if layout.by:
            counts.append(count_shuffled_rows(df))
        original_write(df, folder, layout)

    monkeypatch.setattr(store, "_write", count_and_write)
    return counts


def test_copy_and_purge_do_not_shuffle_table_with_few_buckets(
    session, book, target, shuffled_by_write
):
    declined = [
        {"policy_ref": f"ref {n}", "policy_status": "Submission Declined"}
        for n in range(50)
    ]
    source = book(
        policy_versions=declined,
        vehicles=[{"policy_ref": f"ref {n % 500}"} for n in range(1000)],
    )
    summary_df = purge_policy_keys(session, source, target).where(
        "table_name = 'vehicles'"
    )
    assert collect_sorted_rows(summary_df) == [("vehicles", True, 1000, 100, 900, 450)]
    assert get_output_table(session, target, "vehicles").describe().by.buckets
    assert set(shuffled_by_write) == {0}


def test_delete_with_large_key_list_is_exact_and_shuffles_few_rows(
    lines, shuffled_by_write, monkeypatch
):
    monkeypatch.setattr(merge, "input_bytes", lambda df: 2**40)
    session = clone_session(lines.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys_df = session.range(0, 30_000, 20).selectExpr("nullif(id, 0) AS ref")
    expected_rows = collect_sorted_rows(lines.read().where("ref % 20 != 0"))
    assert delete_keys(StoredTable(session, str(lines.folder)), keys_df) == 90
    assert collect_sorted_rows(lines.read()) == expected_rows
    assert sum(shuffled_by_write) < keys_df.count() + len(expected_rows) // 4


def test_single_document_load_and_purge_in_any_order_rewrite_one_partition_per_table(
    session, target
):
    folder = container_path(target, "a")
    key_df = session.sql("SELECT 5 AS policy_ref")
    load_documents(
        make_deliveries_df(session, *map(order, range(600))), ORDERS_LAYOUT, folder
    )
    tables = stored_tables(session, folder)
    partitionings = [table.describe().by for table in tables.values()]
    assert min(spec.buckets for spec in partitionings) >= 4 and not list(
        Path(folder).glob("_work/*/replaced")
    )

    def reload() -> None:
        load_documents(
            make_deliveries_df(session, order(5, items=2), first_id=1000),
            ORDERS_LAYOUT,
            folder,
        )

    for action in (lambda: purge_documents(session, target, key_df), reload) * 2:
        assert find_changed_partitions(folder, action) == ["items", "orders"]
    assert [table.describe().by for table in tables.values()] == partitionings
    assert collect_sorted_rows(
        tables["items"].read().where("Policy_ref = '5'"), "item_no"
    ) == [(1,), (2,)]
    assert (tables["orders"].read().count(), tables["items"].read().count()) == (
        600,
        599 * 6 + 2,
    )


def test_purge_resumes_after_failure_and_is_idempotent(
    spark, target, tmp_path, monkeypatch
):
    for container in ("a", "b"):
        deliveries_df = make_deliveries_df(
            spark, order(1, 2), order(2, 1) | {"items": ["stray"]}, order(3, 1)
        )
        load_documents(deliveries_df, ORDERS_LAYOUT, container_path(target, container))
    keys_path = str(tmp_path / "keys")
    spark.sql(
        "VALUES ('a', '1'), ('a', '1'), ('a', '2'), ('b', NULL) AS t(container, policy_ref)"
    ).write.parquet(keys_path)
    original_rewrite = merge._rewrite

    def fail_on_items_table(table, *args):
        assert table.folder.name != "items", "stopped"
        original_rewrite(table, *args)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="stopped"):
        patch.setattr(merge, "_rewrite", fail_on_items_table)
        purge_stored_documents(spark, target, keys_path)
    assert collect_sorted_rows(
        purge_stored_documents(spark, target, keys_path).where("rows_purged > 0")
    ) == [("a", "items", 2)]
    assert (
        find_changed_partitions(
            target, lambda: purge_stored_documents(spark, target, keys_path)
        )
        == []
    )
    tables = {
        name: stored_tables(spark, container_path(target, name)).values()
        for name in "ab"
    }
    assert {
        name: [table.read().count() for table in tables[name]] for name in tables
    } == {"a": [1, 1, 0], "b": [3, 3, 1]}


@pytest.mark.parametrize("broadcast_bytes", [2**40, 0], ids=["short list", "long list"])
def test_delete_skips_partition_lookup_when_keys_span_all_partitions(
    spark, target, monkeypatch, broadcast_bytes
):
    ids_df = spark.range(0, 1800, 1, 1)
    table_inputs = {
        "parents": (ids_df.where("id < 600").selectExpr("nullif(id, 0) AS ref"), None),
        "repeated": (
            ids_df.selectExpr("nullif(id % 900, 0) AS ref"),
            partition_by_key_hash(["ref"], 4),
        ),
        "emptied": (ids_df.selectExpr("2L AS ref"), None),
        "empty": (ids_df.selectExpr("id AS ref").limit(0), None),
        "many_folders": (
            ids_df.selectExpr("if(id = 0, 2, 2 * (id % 50) + 1) AS ref"),
            partition_by_key_hash(["ref"], 16),
        ),
    }
    tables = {name: get_output_table(spark, target, name) for name in table_inputs}
    for name, (df, partitioning) in table_inputs.items():
        tables[name].replace(df, partitioning)
    expected_rows = {
        name: collect_sorted_rows(table.read().where("ref % 2 = 1"))
        for name, table in tables.items()
    }
    keys_df = ids_df.where("id % 2 = 0").selectExpr("nullif(id % 900, 0) AS ref")
    read_counts = Counter()
    original_read = StoredTable.read
    monkeypatch.setattr(merge, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        StoredTable,
        "read",
        lambda *args: read_counts.update([args[0].folder.name]) or original_read(*args),
    )

    def delete_and_check(expected_counts: list[int]) -> None:
        assert (
            delete_keys_from_tables(list(tables.values()), keys_df) == expected_counts
        )

    assert find_changed_partitions(
        tables["many_folders"].folder, lambda: delete_and_check([300, 900, 1800, 0, 1])
    ) == ["many_folders"]
    assert [
        read_counts[name] for name in ("repeated", "emptied", "empty", "many_folders")
    ] == [1, 1, 1, 2]
    assert {
        name: collect_sorted_rows(table.read()) for name, table in tables.items()
    } == expected_rows
    assert [table.describe().by for table in tables.values()] == [
        partitioning for _, partitioning in table_inputs.values()
    ]
    assert find_changed_partitions(target, lambda: delete_and_check([0] * 5)) == []


def test_purge_and_reload_rerun_preserves_reloaded_documents(spark, book, target):
    case = upkeep.CASES["purge_and_reload_documents"]
    source = book(**case.tables)
    purge_and_reload_documents(spark, source, target)
    files_before = list_data_files(target)
    assert_same_rows(
        collect_sorted_rows(
            purge_and_reload_documents(spark, source, target).where(case.where)
        ),
        case.rows,
    )
    assert list_data_files(target) == files_before


def test_delete_by_non_key_column_preserves_partitioning_and_rewrites_only_matching_partitions(
    session, lines
):
    assert find_changed_partitions(
        lines.folder, lambda: delete_keys(lines, session.sql("SELECT 49 AS value"))
    ) == ["lines"]
    assert (lines.read().count(), lines.describe().by.buckets) == (1799, 16)


def test_rows_with_null_leading_key_are_distributed_and_support_upsert_and_delete(
    session, lines
):
    assert (
        lines.read()
        .where("ref IS NULL")
        .select("_metadata.file_path")
        .distinct()
        .count()
        > 2
    )
    upsert(
        lines,
        session.sql("SELECT bigint(NULL) AS ref, 300 AS line, -1 AS value"),
        ["ref", "line"],
    )
    assert collect_sorted_rows(lines.read().where("line = 300")) == [(None, 300, -1)]
    assert (
        delete_keys(lines, session.sql("SELECT NULL AS ref")) == 6
        and lines.read().count() == 1794
    )


def test_upsert_on_different_keys_matches_rows_and_preserves_partitioning(
    session, lines
):
    partitioning = lines.describe().by
    upsert(lines, session.sql("SELECT 7 AS line, 8 AS ref"), ["line"])
    assert (
        collect_sorted_rows(lines.read().where("line = 7")) == [(8, 7, 49)]
        and lines.describe().by == partitioning
    )
    assert delete_keys(lines, session.sql("SELECT 8 AS ref")) == 7


def test_replace_groups_overwrites_whole_groups_and_deletes_empty_ones(session, lines):
    groups_df = session.sql("VALUES 1L, 2L AS t(ref)")
    replacement_df = session.sql("SELECT 1L AS ref, 0L AS line, 0L AS value")
    assert (
        len(
            find_changed_partitions(
                lines.folder, lambda: replace_groups(lines, groups_df, replacement_df)
            )
        )
        <= 2
    )
    assert (
        collect_sorted_rows(lines.read().where("ref < 3")) == [(1, 0, 0)]
        and lines.read().count() == 1789
    )


def test_backfilled_fields_match_fields_declared_upfront(session, target):
    documents = [
        order(key) | {"rush": key % 2, "size": {"depth": key, "unit": "cm"}}
        for key in range(300)
    ]
    columns = ORDERS_LAYOUT.root.columns | declare_fields(
        flag="rush", integer="size.depth tax"
    )
    extended_layout = Layout(
        TableSpec("orders", "", columns, defaults={"tax": 0}), ORDERS_LAYOUT.sections
    )
    for name, layout in (("later", ORDERS_LAYOUT), ("at_once", extended_layout)):
        load_documents(
            make_deliveries_df(session, *documents), layout, f"{target}/{name}"
        )
    backfilled_table, expected_table = (
        StoredTable(session, f"{target}/{name}/orders") for name in ("later", "at_once")
    )
    partitioning = backfilled_table.describe().by
    assert backfill_layout(session, extended_layout, f"{target}/later") == {
        "orders": ["rush", "size_depth", "tax"]
    }
    assert collect_sorted_rows(
        backfilled_table.read(), *expected_table.schema().names
    ) == collect_sorted_rows(expected_table.read())
    assert partitioning.buckets and backfilled_table.describe().by == partitioning
    assert (
        find_changed_partitions(
            target, lambda: backfill_layout(session, extended_layout, f"{target}/later")
        )
        == []
    )


def test_field_declaration_is_atomic_applies_to_later_loads_and_rejects_conflicts(
    spark, target
):
    load_documents(
        make_deliveries_df(
            spark, json.dumps({"id": 1, "a": {"b": {"c": "2.0"}}, "B": 5})
        ),
        ORDERS_LAYOUT,
        target,
    )
    table = get_output_table(spark, target, "orders")
    rows_before = table.read().collect()
    with pytest.raises(Exception, match="stopped"):
        add_field_columns(
            table,
            {"c": FieldSpec("a.b.c", "int")},
            lambda df: df.where("raise_error('stopped') IS NULL"),
        )
    assert table.read().collect() == rows_before
    backfilled_df = declare_stored_members(
        spark, str(table.folder), ["c=a.b.c:int", "b=b:decimal(18,2)"]
    )
    assert collect_sorted_rows(backfilled_df, "c", "b", "other_members.B") == [
        (2, None, "5")
    ]
    load_documents(
        make_deliveries_df(spark, {"id": 2, "b": 7}, first_id=1), ORDERS_LAYOUT, target
    )
    assert collect_sorted_rows(table.read(), "b", "other_members.b") == [
        (None, None),
        (7, None),
    ]
    with pytest.raises(ValueError, match="otherwise"):
        add_field_columns(table, {"c": FieldSpec("a.b.c", "string")})
