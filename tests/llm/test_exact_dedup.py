import os
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bordereau.llm import exact_dedup as module
from bordereau.llm.exact_dedup import DedupLedger, drop_exact_duplicates
from bordereau.llm.queries import EXACT_DEDUP_SQL, exact_dedup
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    run_sql,
    sha256,
)
from tests.support import assert_same_rows, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def feed(tmp_path: Path) -> Path:
    (tmp_path / "the feed").mkdir()
    return tmp_path / "the feed"


@pytest.fixture
def deliver(feed, corpus):
    def add_file(name: str, *documents: tuple) -> Path:
        (feed / name).write_bytes(
            Path(corpus(documents), "documents.parquet").read_bytes()
        )
        return feed / name

    return add_file


def test_sample_and_edge_cases_match_reference_sql(spark, sample, corpus):
    for source in (sample, corpus(make_edge_case_documents())):
        assert_same_rows(
            collect_sorted_rows(exact_dedup(spark, source)),
            run_sql(source, EXACT_DEDUP_SQL),
        )


@pytest.mark.parametrize("partitions", [[], ["lang"]], ids=["flat", "partitioned"])
def test_parquet_folder_with_conflicting_columns_matches_reference(
    spark, tmp_path, partitions
):
    docs = make_documents_df(spark, make_edge_case_documents()).withColumn(
        "lang", F.expr("string(doc_id % 3)")
    )
    docs.write.partitionBy(*partitions).parquet(str(tmp_path / "documents.parquet"))
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        make_edge_case_documents(), key=lambda row: (row[0] is None, row[0])
    ):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), i == 0, sha256(text))
        for text, ids in ids_by_text.items()
        for i, doc_id in enumerate(ids)
    ]
    assert_same_rows(collect_sorted_rows(exact_dedup(spark, str(tmp_path))), expected)


def test_finds_duplicates_throughout_large_file(spark):
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "string(if(id % 997 = 0, 0, id)) AS text"
    )
    dropped_df = docs.subtract(drop_exact_duplicates(docs))
    assert collect_sorted_rows(dropped_df, "doc_id") == [
        (doc_id,) for doc_id in range(997, 70_000, 997)
    ]


def test_state_persists_across_batches_and_runs_and_late_smaller_id_is_kept(
    spark, feed, deliver, target
):
    deliver("a", (5, "x  y"), (6, "other"))
    deliver("b", (7, "x\ny"), (8, " x y"))
    DedupLedger(spark, str(feed), target).catch_up(batch_bytes=1)
    os.utime(deliver("c", (2, "x y")), (1e9, 1e9))
    ledger = DedupLedger(spark, str(feed), target)
    ledger.catch_up()
    ledger.catch_up()

    expected = [
        (2, 2, 3, True),
        (5, 2, 3, False),
        (6, 6, 1, True),
        (7, 2, 3, False),
        (8, 8, 1, True),
    ]
    assert collect_sorted_rows(ledger.groups(), *RESULT_COLUMNS) == expected
    assert len(list(Path(target, "verdicts").glob("batch-*"))) == 3
    assert "RocksDBStateStoreProvider" in Path(target, "state/offsets/0").read_text()


def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, feed, deliver, target, monkeypatch
):
    monkeypatch.setattr(module, "MAX_BROADCAST_BYTES", 0)
    deliver("a", (1, "aa"), (2, "bb"))
    deliver("b", (3, "bb"), (4, "aa"), (5, "cc"))
    ledger = DedupLedger(
        spark,
        str(feed),
        target,
        digest=lambda text: F.length(text).cast("string").cast("binary"),
    )
    ledger.catch_up(batch_bytes=1)
    expected = [
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 1, 2, False),
        (5, 5, 1, True),
    ]
    assert collect_sorted_rows(ledger.groups(), *RESULT_COLUMNS) == expected


def test_batch_retry_after_write_is_idempotent(spark, feed, deliver, target):
    class FailingLedger(DedupLedger):
        def _record(self, batch_df, batch_id):
            super()._record(batch_df, batch_id)
            raise OSError("lost")

    deliver("a", *((doc_id, "copy") for doc_id in range(500)))
    with pytest.raises(StreamingQueryException):
        FailingLedger(spark, str(feed), target).catch_up()
    ledger = DedupLedger(spark, str(feed), target)
    ledger.catch_up()
    assert collect_sorted_rows(ledger.groups(), *RESULT_COLUMNS) == [
        (doc_id, 0, 500, doc_id == 0) for doc_id in range(500)
    ]


def test_drop_exact_duplicates_keeps_one_row_and_preserves_columns(spark):
    docs = make_documents_df(
        spark,
        [
            (2, "a b"),
            (1, "a\tb"),
            (1, "a\tb"),
            (None, "a b"),
            (None, "c"),
            (3, None),
            (4, ""),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "locator") == [
        (None, "c", "locator"),
        (1, "a\tb", "locator"),
        (3, None, "locator"),
    ]
