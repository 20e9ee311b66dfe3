"""Tests for unmatched-posting alerts with query restarts, late data and replayed micro-batches."""

from datetime import datetime, timedelta
from itertools import count
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bordereau.reconciliation.postings import POSTING_SCHEMA
from bordereau.session import clone_session
from bordereau.streaming.alerts import PostingMonitor
from bordereau.streaming.feeds import read_feed
from tests.support import assert_same_rows, collect_sorted_rows, coerce_to_type
from tests.test_streaming import inject_crash_after

START_TIME = datetime(2025, 1, 31, 23)


def make_posting(source: str, amount: int | None, minute: float | None) -> dict:
    posted_at = None if minute is None else START_TIME + timedelta(minutes=minute)
    return {
        "source": source,
        "policy_num": "P",
        "effective_date": "2025-01-01",
        "amount": amount,
        "posted_at": posted_at,
    }


@pytest.fixture
def monitor(spark, target):
    return PostingMonitor.in_folder(
        clone_session(spark, {"spark.sql.shuffle.partitions": "1"}), target
    )


@pytest.fixture
def deliver(monitor, tmp_path):
    """Return a function that writes each batch of postings to a file, then runs the query on all available data."""
    file_ids = count()
    schema = StructType.fromDDL(POSTING_SCHEMA)
    for feed in ("postings", "ticks"):
        (tmp_path / feed).mkdir()

    def write_and_process(*batches: list[dict], tick: float | None = None) -> list:
        for rows in batches:
            postings_table = pa.Table.from_pylist(
                [coerce_to_type(row, schema) for row in rows], to_arrow_schema(schema)
            )
            pq.write_table(
                postings_table, tmp_path / f"postings/{next(file_ids)}.parquet"
            )
        if tick is not None:
            tick_table = pa.table({"now": [START_TIME + timedelta(minutes=tick)]})
            pq.write_table(tick_table, tmp_path / f"ticks/{next(file_ids)}.parquet")
        feeds = (("postings", schema), ("ticks", "now timestamp_ntz"))
        streams = (
            read_feed(monitor.alerts.spark, str(tmp_path / name), feed_schema, 1)
            for name, feed_schema in feeds
        )
        query = monitor.track(*streams).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.recentProgress

    return write_and_process


def test_alert_is_written_once_on_timeout_and_retracted_by_late_match(
    monitor, deliver, monkeypatch
):
    def read_alerts() -> list[tuple]:
        return collect_sorted_rows(monitor.alerts.read(), "source", "amount")

    deliver(
        [
            make_posting("Policy", 1, 0),
            make_posting("Policy", 2, 0),
            make_posting("Billing", 2, 29.99),
        ]
    )
    assert read_alerts() == []
    inject_crash_after(monkeypatch, monitor.alerts, "replace_partitions")
    with pytest.raises(Exception, match="stopped"):
        deliver(tick=30)
    progress = deliver(tick=500)
    assert read_alerts() == [("Policy", 1)]
    assert "symmetricHashJoin" in {
        state.operatorName for state in progress[-1].stateOperators
    }
    assert all(state.numRowsTotal <= 2 for state in progress[-1].stateOperators)

    deliver(
        [
            make_posting("Billing", 1, 30),
            make_posting("Billing", 3, 5),
            make_posting("Billing", 3, 5),
            make_posting("Policy", 4, None),
        ]
    )
    assert read_alerts() == [("Billing", 3), ("Billing", 3)]
    assert collect_sorted_rows(monitor.late.read(), "amount") == [
        (1,),
        (3,),
        (3,),
        (4,),
    ]
    assert monitor.postings.read().count() == 7


@pytest.mark.parametrize("disorder", [0, 45], ids=["in order", "out of order"])
def test_active_alerts_are_independent_of_arrival_order(monitor, deliver, disorder):
    rng = Random(disorder)
    minutes = [
        rng.randrange(0, 240, 5) + rng.choice([0, 0, 0.01, 0.99, 1.5])
        for _ in range(400)
    ]
    rows = [
        (rng.choice(["Policy", "Billing"]), rng.choice([None, *range(40)]), minute)
        for minute in minutes
    ]
    rows = sorted(rows + rows[:20], key=lambda row: row[2] + rng.uniform(0, disorder))
    deliver(
        *(
            [make_posting(*row) for row in rows[offset : offset + 105]]
            for offset in range(0, 420, 105)
        )
    )
    deliver(tick=250.5)

    def has_match(source: str, amount: int | None, minute: float) -> bool:
        candidates = (other for other in rows if abs(round(other[2] - minute, 2)) <= 30)
        return amount is not None and any(
            other[0] != source and other[1] == amount for other in candidates
        )

    expected = [row for row in rows if row[2] <= 220.5 and not has_match(*row)]
    actual = collect_sorted_rows(
        monitor.standing(START_TIME + timedelta(minutes=250.5)),
        "source",
        "amount",
        "posted_at",
    )
    assert_same_rows(
        actual, [(*row[:2], str(make_posting(*row)["posted_at"])) for row in expected]
    )
    assert 50 < len(expected) < 300 and monitor.late.read().isEmpty() == (not disorder)
