"""Tests for streaming tables with restarts, late-arriving data and retried micro-batches."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from bordereau.sources.paths import SharedPath
from bordereau.sources.schemas import SCHEMAS
from bordereau.sources.store import StoredTable
from bordereau.streaming import live_tables
from bordereau.streaming.feeds import catch_up, read_feed, replay
from tests.support import make_arrow_table, make_input_df, collect_sorted_rows


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def table(session, target):
    return StoredTable(session, f"{target}/table")


@pytest.fixture
def deliver(session, tmp_path):
    """Return a helper that writes one file per non-empty input table and runs the pipeline on all available data."""
    file_counter = count()

    def write_and_process(pipeline, **rows_by_table):
        for name, rows in rows_by_table.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    make_arrow_table(name, rows),
                    tmp_path / name / f"{next(file_counter)}.parquet",
                )
        catch_up(
            pipeline(
                *(
                    read_feed(session, str(tmp_path / name), SCHEMAS[name], 1)
                    for name in rows_by_table
                )
            )
        )

    return write_and_process


def inject_crash_after(monkeypatch, table, method_name):
    """Fail one micro-batch after it writes to the table but before it is committed to the checkpoint."""
    original_write = getattr(table, method_name)

    def write_then_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        monkeypatch.undo()
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, method_name, write_then_crash)


def test_replay_processes_each_row_exactly_once_across_batches_and_restart(
    session, target
):
    batches_by_run = []

    def pipeline(stream_df):
        batches_by_run.append([])
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches_by_run[-1].append(collect_sorted_rows(batch_df))
        )
        return [writer.option("checkpointLocation", target)]

    replay(
        [session.range(100, numPartitions=2)],
        pipeline,
        SharedPath(session, f"{target}-feeds"),
    )
    assert [len(batches) for batches in batches_by_run] == [2, 1]
    assert sorted(
        row for batches in batches_by_run for batch in batches for row in batch
    ) == [(n,) for n in range(100)]


def test_rerun_resumes_from_checkpoint_and_rewrites_only_changed_partitions(
    session, book, target
):
    def make_source(*days):
        version = {"txn_status": "Committed", "effective_premium": 5}
        return book(
            policy_versions=[
                version | {"txn_date": f"2025-{day}T12:00"} for day in days
            ]
        )

    first_run_df = live_tables.stream_daily_premium(
        session, make_source("01-05", "02-05"), target
    )
    (january_file,) = (
        file for file in first_run_df.inputFiles() if "=2025-01-01" in file
    )
    second_run_df = live_tables.stream_daily_premium(
        session, make_source("01-05", "02-05", "02-05"), target
    )
    assert collect_sorted_rows(second_run_df, "booking_day", "written_premium") == [
        ("2025-01-05", 5),
        ("2025-02-05", 10),
    ]
    assert january_file in second_run_df.inputFiles()


def test_variance_clears_when_matching_billing_posting_arrives(deliver, table):
    pipeline = partial(live_tables.track_ledger_variance, table=table)
    version = {
        "txn_status": "Committed",
        "policy_number": "P-1",
        "effective_date": "2025-01-01",
    }
    deliver(
        pipeline,
        policy_versions=[version | {"effective_premium": 9}],
        billing_transactions=[],
    )
    assert collect_sorted_rows(table.read(), "policy_num", "variance") == [("P", 9)]
    posting = {"policy_num": "P", "effective_date": "2025-01-01", "premium": 8.5}
    deliver(pipeline, policy_versions=[], billing_transactions=[posting])
    assert table.read().isEmpty()


def test_late_notice_is_counted_once_and_does_not_change_state(
    deliver, table, monkeypatch
):
    pipeline = partial(live_tables.track_cancellation_notices, table=table)
    deliver(
        pipeline,
        policy_versions=[
            {"policy_number": "P", "txn_type": "Reinstate", "txn_date": "2025-03-01"}
        ],
    )
    inject_crash_after(monkeypatch, table, "replace")
    with pytest.raises(Exception, match="stopped"):
        deliver(
            pipeline,
            policy_versions=[
                {"policy_number": "P", "txn_type": "Cancel", "txn_date": "2020-01-01"}
            ],
        )
    deliver(pipeline, policy_versions=[])
    assert collect_sorted_rows(table.read(), "state", "notices") == [("rescinded", 1)]


def test_postings_are_deduplicated_when_batch_is_retried(
    session, deliver, table, monkeypatch
):
    pipeline = partial(
        live_tables.track_new_postings,
        table=table,
        codes=make_input_df(session, "code_lists", []),
    )
    inject_crash_after(monkeypatch, table, "replace_partitions")
    with pytest.raises(Exception, match="stopped"):
        deliver(pipeline, billing_transactions=[{}, {}, {"policy_num": "A"}])
    first_batch_files = set(table.read().inputFiles())
    deliver(
        pipeline, billing_transactions=[{}, {"policy_num": "A"}, {"policy_num": "B"}]
    )
    assert collect_sorted_rows(table.read(), "policy_num") == [(None,), ("A",), ("B",)]
    assert first_batch_files < set(table.read().inputFiles())


def test_stale_document_does_not_overwrite_newer_version(
    session, deliver, table, target
):
    quarantine = StoredTable(session, f"{target}/quarantine")
    pipeline = partial(live_tables.track_documents, table=table, quarantine=quarantine)
    deliver(
        pipeline,
        policy_documents=[{"landing_id": 5, "body": '{"id":1,"PolicyStatus":"new"}'}],
    )
    # The second body is intentionally truncated.
    late_documents = [
        {"landing_id": 1, "body": '{"id":1,"PolicyStatus":"old"}'},
        {"landing_id": 2, "body": '{"id":1'},
    ]
    deliver(pipeline, policy_documents=late_documents)
    assert collect_sorted_rows(table.read(), "policy_status", "deliveries") == [
        ("new", 2)
    ]
    assert collect_sorted_rows(quarantine.read(), "landing_id", "reason") == [
        (2, "not_an_object")
    ]
