"""Tests for the scheduled load of a landing folder. All files, including malformed ones, are synthetic."""

import json
import os
from pathlib import Path

import pytest

from bordereau.ingest import landing_load
from bordereau.ingest.landing_load import LandingLoader, load_landing_folder
from bordereau.ingest.loader import read_loaded
from bordereau.ingest.policy_load import container_path, list_containers
from bordereau.sources.store import StoredTable
from tests.support import get_query_plan, collect_sorted_rows, count_scanned_rows
from tests.test_ingest import ORDERS_LAYOUT

JANUARY_PARTITION = "container=a+%2Fb/landing_month=2025-01-01"


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "the landing").mkdir()
    return tmp_path / "the landing"


@pytest.fixture
def land(landing):
    def write_file(
        name: str, content: list | str, modified: int = 1_750_000_000
    ) -> None:
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
        os.utime(landing / name, (modified, modified))

    return write_file


@pytest.fixture
def load(spark, landing, target):
    """Return a factory for fresh loaders that share no state beyond the landing and target folders."""
    return lambda: LandingLoader(spark, str(landing), target, ORDERS_LAYOUT)


def test_incremental_run_opens_only_new_files_regardless_of_mtime(
    spark, land, load, target, monkeypatch
):
    opened_batches = []
    original_open = landing_load.open_landing_files
    monkeypatch.setattr(
        landing_load,
        "open_landing_files",
        lambda *args: opened_batches.append(args[2]) or original_open(*args),
    )
    monkeypatch.setattr(landing_load, "FILES_PER_READ", 1)
    assert load().run() == 1
    land(
        f"{JANUARY_PARTITION}/first [1],{{x}}.json",
        [{"id": 1, "status": "new"}, {"id": "1", "status": "newest"}, "stray"],
    )
    load().run()
    land(
        f"{JANUARY_PARTITION}/held up 100%.json",
        [{"id": 1, "status": "stale"}, {"id": 2}],
        modified=1_000_000,
    )
    land("loose.json", [{"id": 1}])
    land("_uploading.json", "[")
    assert [load().run(), load().run()] == [3, 4]

    assert sorted(opened_batches) == [
        [f"{JANUARY_PARTITION}/first [1],{{x}}.json"],
        [f"{JANUARY_PARTITION}/held up 100%.json"],
        ["loose.json"],
    ]
    assert collect_sorted_rows(load().log.read()) == [
        (2, "a+/b", "2025-01-01", 2, 1, 1, 1),
        (3, "a+/b", "2025-01-01", 2, 2, 1, 2),
        (3, "versions", "2025-06-01", 1, 1, 1, 1),
    ]
    orders_df = read_loaded(
        spark, ORDERS_LAYOUT, container_path(target, "a+/b"), "orders"
    )
    assert collect_sorted_rows(orders_df, "Policy_ref", "status") == [
        ("1", "newest"),
        ("2", None),
    ]


def test_unreadable_files_are_reported_and_loaded_once_fixed(land, load, caplog):
    for name, content in {
        "good": [{"id": 1}],
        "none": [],
        "cut": '[{"id": 2}',
        "empty": "",
        "object": "{}",
    }.items():
        land(name, content)
    load().run()
    assert "3 files are unreadable, such as cut" in caplog.text
    land("cut", [{"id": 2}])
    load().run()
    unreadable_rows = [
        (run, name, False, None) for run in (1, 2) for name in ("empty", "object")
    ]
    expected = [
        (1, "good", True, 1),
        (1, "none", True, 0),
        (1, "cut", False, None),
        (2, "cut", True, 1),
        *unreadable_rows,
    ]
    assert collect_sorted_rows(load().files.read()) == sorted(expected)
    assert collect_sorted_rows(
        load().log.read(), "run", "documents", "stored_policies"
    ) == [(1, 1, 1), (2, 1, 2)]


@pytest.mark.parametrize("step", ["_record_files", "_upsert"])
def test_interrupted_run_resumes_with_original_counts_and_is_logged_once(
    land, load, monkeypatch, step
):
    land("first", [{"id": 1}, {"id": 2}])
    original_step = getattr(LandingLoader, step)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LandingLoader, step, lambda *args: original_step(*args) or 1 / 0)
        load().run()
    assert [load().run(), load().run()] == [1, 2]
    assert collect_sorted_rows(
        load().log.read(), "run", "documents", "new_ids", "stored_policies"
    ) == [(1, 2, 2, 2)]


def test_interrupted_run_is_not_logged_while_its_file_is_unreadable(
    land, load, monkeypatch
):
    land("first", [{"id": 1}])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LandingLoader, "_upsert", lambda *_: 1 / 0)
        load().run()
    land("first", "[")
    with pytest.raises(OSError, match="first has become unreadable"):
        load().run()
    assert not load().log.exists()


def test_load_landing_folder_populates_policy_tables(spark, land, landing, target):
    land("container=policy/one.json", '\ufeff[{"id": "d", "Forms": [{"Code": "F1"}]}]')
    assert collect_sorted_rows(load_landing_folder(spark, str(landing), target)) == [
        (1, "policy", "2025-06-01", 1, 1, 1, 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{container_path(target, 'policy')}/Forms"), "Code"
    ) == [("F1",)]


def test_detects_new_ids_without_broadcast_join(land, load, monkeypatch):
    land("first.json", [{"id": 1}])
    load().run()
    query_plans = {}
    original_replace = StoredTable.replace

    def spy_replace(table, df, *args, **kwargs):
        query_plans[table.folder.name] = get_query_plan(df)
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    land("second.json", [{"id": 1}, {"id": 2}])
    load().run()
    assert collect_sorted_rows(load().log.read(), "run", "ids", "new_ids") == [
        (1, 1, 1),
        (2, 2, 1),
    ]
    assert (
        "Join" in query_plans["landing_run"]
        and "Broadcast" not in query_plans["landing_run"]
    )


def test_container_load_scans_only_its_own_deliveries(land, load, monkeypatch):
    for container, document_count in (("few", 2), ("many", 30)):
        land(
            f"container={container}/all.json",
            [{"id": i} for i in range(document_count)],
        )
    scanned_row_counts = []
    monkeypatch.setattr(
        landing_load,
        "load_documents",
        lambda deliveries_df, *_: scanned_row_counts.append(
            count_scanned_rows(deliveries_df)
        ),
    )
    load().run()
    assert sorted(scanned_row_counts) == [2, 30]


def test_run_without_new_files_reads_no_stored_documents(land, load, monkeypatch):
    land("first.json", [{"id": 1}])
    load().run()
    input_files = []
    original_publish = StoredTable._publish

    def spy_publish(table, staging_dir, df, *args):
        input_files.extend(df.inputFiles())
        original_publish(table, staging_dir, df, *args)

    monkeypatch.setattr(StoredTable, "_publish", spy_publish)
    assert load().run() == 2
    assert [file for file in input_files if "/orders/" in file] == []
    assert collect_sorted_rows(load().log.read(), "run", "stored_policies") == [(1, 1)]


def test_edge_case_containers_and_deliveries_stay_distinct_across_read_batches(
    spark, land, load, target, monkeypatch
):
    monkeypatch.setattr(landing_load, "FILES_PER_READ", 2)
    for i in range(3):
        land(
            f"container=a/{i}.json", [{"id": 1}, {"id": None}, None, {"id": f"own {i}"}]
        )
    land("container=A/one.json", [{"id": 1}])
    land("container=__HIVE_DEFAULT_PARTITION__/one.json", [{"id": 1}, {"id": 1}])
    land("container=hollow/none.json", [])
    land("container=broken/cut.json", "[")
    load().run()
    assert collect_sorted_rows(
        load().log.read(), "container", "documents", "ids", "new_ids", "stored_policies"
    ) == [
        ("", 2, 1, 1, 1),
        ("A", 1, 1, 1, 1),
        ("a", 6, 4, 4, 4),
    ]
    assert sorted(list_containers(spark, target)) == ["", "A", "a"]
