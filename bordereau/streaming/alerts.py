"""Streaming alerts for postings that have no match in the other ledger within the settling window.

A stream-stream outer join with an event-time watermark keeps each posting in state only for its settling window, so
state does not grow with history. Matched postings need no further processing. Postings that expire unmatched are
rechecked against the stored postings from that period and, if confirmed, become alerts. A posting that arrives out of
order is checked against the stored postings immediately and retracts any alerts it resolves, so the result does not
depend on arrival order or batch boundaries.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bordereau.defaults import RUN_AT
from bordereau.functions.dates import truncate_to_month, utc_literal
from bordereau.operators.joins import join_null_safe, union_by_name
from bordereau.operators.schema import to_struct_type, conform_to_schema
from bordereau.reconciliation.ledgers import (
    IS_BILLING_SOURCE,
    IS_POLICY_SOURCE,
    SETTLING_MINUTES,
    TERM_KEY,
)
from bordereau.reconciliation.postings import (
    MATCH_KEY,
    POSTING_SCHEMA,
    build_ledger_postings,
    find_unmatched_postings,
)
from bordereau.sources.description import by_month
from bordereau.sources.scratch import new_scratch_path, staged
from bordereau.sources.store import StoredTable, get_output_table
from bordereau.sources.tables import read_codes, read_tables
from bordereau.streaming.feeds import replay
from bordereau.streaming.sinks import write_micro_batch

_MONTH_PARTITIONING = by_month("posted_at")
_EPOCH_MINUTE_TEMPLATE = (
    "unix_date(date({0})) * 1440L + hour({0}) * 60 + minute({0})".format
)
_HAS_PARTIAL_MINUTE_TEMPLATE = "int(extract(SECOND FROM {0}) > 0)".format


@dataclass(frozen=True)
class PostingMonitor:
    """Maintains tables of open ``alerts``, all ``postings`` so far, and postings that are ``late`` or lack a time."""

    alerts: StoredTable
    postings: StoredTable
    late: StoredTable
    minutes: int = SETTLING_MINUTES

    @classmethod
    def in_folder(
        cls, spark: SparkSession, target: str, settling_minutes: int = SETTLING_MINUTES
    ) -> "PostingMonitor":
        table_names = ("posting_alerts", "monitored_postings", "late_postings")
        return cls(
            *(get_output_table(spark, target, name) for name in table_names),
            settling_minutes,
        )

    def track(
        self, postings_df: DataFrame, heartbeats_df: DataFrame | None = None
    ) -> DataStreamWriter:
        """Build the streaming query that maintains the tables from the output of ``build_ledger_postings``.

        The event-time clock is the latest timestamp seen. ``heartbeats_df``, a stream with a ``now`` column, advances
        it while the ledgers are idle; heartbeats are rounded up to a whole minute.
        """
        self.alerts.create_if_missing(
            to_struct_type(POSTING_SCHEMA), _MONTH_PARTITIONING
        )
        for table in (self.postings, self.late):
            table.create_if_missing(to_struct_type(POSTING_SCHEMA))
        if heartbeats_df is not None:
            epoch_minute_sql = f"{_EPOCH_MINUTE_TEMPLATE('now')} + {_HAS_PARTIAL_MINUTE_TEMPLATE('now')}"
            posted_at_sql = f"timestampadd(MINUTE, {epoch_minute_sql}, TIMESTAMP_NTZ'1970-01-01') AS posted_at"
            postings_df = union_by_name(
                postings_df, heartbeats_df.selectExpr(posted_at_sql)
            )
        events_df = union_by_name(
            postings_df.withColumn("has_arrived", F.lit(True)),
            self._timed_out(postings_df),
        )
        writer = events_df.writeStream.foreachBatch(self._store)
        return writer.option("checkpointLocation", f"{self.alerts.work}/checkpoint")

    def standing(self, now: datetime) -> DataFrame:
        """Return the open alerts for postings whose settling window had elapsed by ``now``."""
        return self.alerts.read().where(
            F.col("posted_at") <= utc_literal(now - timedelta(minutes=self.minutes))
        )

    def _timed_out(self, postings_df: DataFrame) -> DataFrame:
        """Return one posting per key, ledger and minute whose settling window expires without a definite match.

        Both sides are deduplicated to whole minutes, which bounds the join fan-out per key. Match candidates are
        timestamped with the earliest minute they can match, so the watermark evicts a posting as soon as its own
        window expires.
        """
        lead_minutes = self.minutes - 2
        span_minutes = 2 * self.minutes - 2
        has_complete_key = " AND ".join(f"{name} IS NOT NULL" for name in MATCH_KEY)
        other_ledger = f"CASE WHEN {IS_POLICY_SOURCE} THEN 'Billing' WHEN {IS_BILLING_SOURCE} THEN 'Policy' END"
        timestamped_df = postings_df.where("posted_at IS NOT NULL").withColumn(
            "key", F.struct(*MATCH_KEY)
        )
        pending_df = timestamped_df.selectExpr(
            "key",
            "coalesce(source, 'Clock') AS asker",
            f"timestamp_seconds(60 * ({_EPOCH_MINUTE_TEMPLATE('posted_at')} + {_HAS_PARTIAL_MINUTE_TEMPLATE('posted_at')})) AS asked_at",
            "posted_at",
        )
        candidates_df = timestamped_df.selectExpr(
            "key AS offered",
            f"coalesce(if({has_complete_key}, {other_ledger}, NULL), 'Nobody') AS offered_to",
            f"timestamp_seconds(60 * ({_EPOCH_MINUTE_TEMPLATE('posted_at')} - {lead_minutes})) AS offered_from",
        )
        pending_df = pending_df.withWatermark(
            "asked_at", f"{60 * self.minutes - 1} seconds"
        )
        candidates_df = candidates_df.withWatermark(
            "offered_from", f"{60 * (self.minutes - lead_minutes) - 1} seconds"
        )
        join_condition = f"""key = offered AND asker = offered_to
                      AND asked_at >= offered_from AND asked_at <= offered_from + INTERVAL {span_minutes} MINUTES"""
        pending_df = pending_df.dropDuplicates(["key", "asker", "asked_at"])
        candidates_df = candidates_df.dropDuplicates()
        return (
            pending_df.join(candidates_df, F.expr(join_condition), "left")
            .where("offered_to IS NULL")
            .select("key.*", "posted_at")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Each step is idempotent, because a batch may be retried after a restart."""
        with staged(batch_df) as events_df:
            previous_clock = F.lit(self.postings.describe().notes.get("clock")).cast(
                "timestamp_ntz"
            )
            new_postings_df = conform_to_schema(
                events_df.where("has_arrived AND source IS NOT NULL"), POSTING_SCHEMA
            )
            max_event_time = F.greatest(F.max("posted_at"), previous_clock).cast(
                "string"
            )
            arrival_count, clock = (
                events_df.where("has_arrived").agg(F.count("*"), max_event_time).first()
            )
            if arrival_count:
                write_micro_batch(
                    self.late,
                    new_postings_df.where(
                        F.isnull("posted_at") | self._is_due(previous_clock)
                    ),
                    batch_id,
                )
                write_micro_batch(
                    self.postings, new_postings_df, batch_id, notes={"clock": clock}
                )
            recheck_df = events_df.where(
                F.isnull("has_arrived") | (F.col("posted_at") <= previous_clock)
            )
            self._judge_around(recheck_df, F.lit(clock).cast("timestamp_ntz"))

    def _judge_around(self, recheck_df: DataFrame, clock: Column) -> None:
        """Recompute the alerts that share a match key with ``recheck_df`` and fall in or near its time range."""
        margin = F.expr(f"INTERVAL {self.minutes + 1} MINUTES")
        start = F.col("posted_at") - margin
        end = F.col("posted_at") + margin
        months = F.array_distinct(
            F.flatten(
                F.collect_set(F.array(truncate_to_month(start), truncate_to_month(end)))
            )
        )
        # Collect as strings, since Spark supports a wider date range than Python.
        agg_exprs = (
            times.cast("array<string>")
            for times in (F.array(F.min(start), F.max(end)), months)
        )
        bounds, months = recheck_df.agg(*agg_exprs).first()
        if not months:
            return
        lower_bound, upper_bound = (
            F.lit(bound).cast("timestamp_ntz") for bound in bounds
        )
        keys_df = recheck_df.select(*MATCH_KEY).distinct()
        in_scope = F.col("posted_at").between(
            lower_bound, upper_bound
        ) & truncate_to_month("posted_at").cast("string").isin(months)
        nearby_df = self.postings.read().where(
            F.col("posted_at").between(lower_bound - margin, upper_bound + margin)
        )
        unmatched_df = find_unmatched_postings(
            join_null_safe(nearby_df, keys_df, MATCH_KEY, "left_semi"), self.minutes
        )
        alerts_df = self.alerts.read(map(_MONTH_PARTITIONING.folder, months))
        unaffected_df = alerts_df.where(~in_scope).union(
            join_null_safe(alerts_df.where(in_scope), keys_df, MATCH_KEY, "left_anti")
        )
        self.alerts.replace_partitions(
            unaffected_df.union(unmatched_df.where(in_scope & self._is_due(clock))),
            _MONTH_PARTITIONING,
            months,
        )

    def _is_due(self, clock: Column) -> Column:
        return F.col("posted_at") <= clock - F.expr(f"INTERVAL {self.minutes} MINUTES")


def stream_unmatched_postings(
    spark: SparkSession,
    source: str,
    run_at: datetime = RUN_AT,
    settling_minutes: int = SETTLING_MINUTES,
    target: str | None = None,
) -> DataFrame:
    """Alert on each policy transaction or billing posting with no match in the other ledger in the settling window.

    Both ledgers are replayed as streams, older postings first but about 10% out of order, with one restart partway
    through. The clock is then advanced to ``run_at``. Rerunning with the same ``target`` processes only new rows.
    """
    monitor = PostingMonitor.in_folder(
        spark, target or new_scratch_path(spark, "posting_alerts"), settling_minutes
    )
    versions_df, transactions_df = read_tables(
        spark, source, "policy_versions", "billing_transactions"
    )
    codes_df = read_codes(spark, source)
    now = utc_literal(run_at)
    billing_match_cols = (
        "policy_number",
        "effective_date",
        "txn_status",
        "txn_type",
        "policy_status",
    )
    source_dfs = (
        versions_df.select(
            "policy_ref", "effective_premium", "last_updated_on", *billing_match_cols
        ),
        transactions_df.select(*TERM_KEY, "premium", "time_stamp"),
        spark.range(0, 1, 1, 1).select(now.alias("now")),
    )

    def assign_batch_index(timestamp_col: str) -> Column:
        in_order_index = sum(
            F.when(F.col(timestamp_col) > now - timedelta(days), 1).otherwise(0)
            for days in (365, 90)
        )
        return F.when(F.pmod(F.xxhash64(timestamp_col), 10) == 0, 2).otherwise(
            in_order_index
        )

    def build_writers(
        versions_df: DataFrame, transactions_df: DataFrame, heartbeats_df: DataFrame
    ) -> list[DataStreamWriter]:
        return [
            monitor.track(
                build_ledger_postings(versions_df, transactions_df, codes_df),
                heartbeats_df,
            )
        ]

    batch_indexes = (
        assign_batch_index("last_updated_on"),
        assign_batch_index("time_stamp"),
        F.lit(2),
    )
    replay(
        source_dfs, build_writers, monitor.alerts.work / "feeds", arrivals=batch_indexes
    )
    return monitor.standing(run_at)
