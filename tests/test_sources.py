"""Tests for landing files, catalog tables and scratch directories."""

import os
from types import SimpleNamespace

import pytest

from bordereau.policies.current import current_status_conflicts
from bordereau.sources.landing import read_landing_folder
from bordereau.sources.paths import SharedPath
from bordereau.sources.scratch import (
    get_checkpoint_root,
    new_scratch_path,
    staging_folder,
)
from bordereau.sources.tables import read_table
from tests.support import collect_sorted_rows


def test_landing_files_are_read_in_arrival_order(spark, tmp_path):
    folder = tmp_path / "feed=a"
    folder.mkdir()
    (folder / "late one.json").write_text('[{"id":"é"},\n 5]', encoding="utf-8-sig")
    (folder / "z-early.json").write_text('[{"id":1}]')
    (folder / "nothing.json").write_text("[]")
    os.utime(folder / "z-early.json", (1000, 1000))
    rows = (
        read_landing_folder(spark, str(tmp_path))
        .orderBy("landing_id")
        .select("feed", "body")
        .collect()
    )
    assert rows == [("a", '{"id":1}'), ("a", '{"id":"é"}'), ("a", "5")]


# The file contents are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [b"", b" ", b'[{"id":1},{"id"', b'[{"id":1}] x', b'{"id":1}', b'[{"id":"\xff"}]'],
)
def test_malformed_landing_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "good.json").write_text('[{"id":1}]')
    (tmp_path / "broken.json").write_bytes(content)
    with pytest.raises(Exception, match="broken.json"):
        read_landing_folder(spark, str(tmp_path)).collect()


def test_catalog_and_folder_sources_return_same_results(spark, sample_folder):
    folder = str(sample_folder / "sf0.01")
    spark.sql("CREATE DATABASE book")
    for name in ("policy_current", "code_lists"):
        read_table(spark, folder, name).write.saveAsTable(f"book.{name}", format="orc")
    assert collect_sorted_rows(
        current_status_conflicts(spark, "catalog:book")
    ) == collect_sorted_rows(current_status_conflicts(spark, folder))


def test_scratch_paths_are_under_shared_checkpoint_root(spark):
    root = get_checkpoint_root(spark)
    assert new_scratch_path(spark, "x").startswith(f"{root}/x-")
    with staging_folder(spark, "y") as folder:
        assert folder.exists()
    assert not folder.exists()
    assert SharedPath(spark, root).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_spark)
