"""Month-end close: run all finance reports for one run timestamp, logging completed steps so the run can resume."""

import logging
import time
from collections.abc import Callable
from datetime import datetime
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently
from bordereau.defaults import RUN_AT
from bordereau.functions.dates import to_business_date, office_time_columns, utc_literal
from bordereau.functions.money import MONEY
from bordereau.operators.joins import union_by_name
from bordereau.operators.periods import SCHEDULED, get_run_period
from bordereau.plans.experience import (
    BREAKDOWN_TABLE,
    EXPERIENCE_TABLE,
    experience_report,
    month_total_metric_name,
)
from bordereau.plans.premium_loss import PREMIUM_LOSS_TABLE, premium_loss_report
from bordereau.plans.reconcile import MISMATCH_TABLES, reconcile_policy_billing
from bordereau.plans.register import REGISTER_TABLE, transaction_register
from bordereau.sources.scratch import new_scratch_path
from bordereau.sources.store import get_output_table

logger = logging.getLogger(__name__)

CLOSE_LOG_TABLE = "close_log"


class CloseStep(NamedTuple):
    """A job in the close, its output tables, and the name of the write metric to log as its control total."""

    name: str
    run: Callable[[], object]
    tables: tuple[str, ...]
    control_total: str


def build_close_steps(
    spark: SparkSession, source: str, run_at: datetime, run_kind: str, target: str
) -> list[CloseStep]:
    """Build the steps of the month-end close. The steps are independent of each other."""

    def bind_job(job_fn: Callable, **kwargs) -> Callable[[], object]:
        return partial(job_fn, spark, source, run_at=run_at, target=target, **kwargs)

    as_of = to_business_date(run_at)
    # The experience report's date ranges overlap, so only the total for the run's month ties to the ledger.
    month_metric = month_total_metric_name(get_run_period(run_kind, as_of).period_start)
    return [
        CloseStep(
            "register",
            bind_job(transaction_register, as_of=as_of),
            (REGISTER_TABLE,),
            "written_prem",
        ),
        CloseStep(
            "premium_loss",
            bind_job(premium_loss_report, as_of=as_of),
            (PREMIUM_LOSS_TABLE,),
            "netwritten",
        ),
        CloseStep(
            "experience",
            bind_job(experience_report, as_of=as_of, breakdown=run_kind),
            (EXPERIENCE_TABLE, BREAKDOWN_TABLE),
            month_metric,
        ),
        CloseStep(
            "reconciliation",
            bind_job(reconcile_policy_billing),
            tuple(MISMATCH_TABLES.values()),
            "WrittenPremium",
        ),
    ]


def month_end_close(
    spark: SparkSession,
    source: str,
    run_at: datetime = RUN_AT,
    run_kind: str = SCHEDULED,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the register, both premium reports and the reconciliation, and log each completed step.

    The experience breakdown covers the month just closed for a ``scheduled`` run and the month to date for an
    ``adhoc`` run. Rerunning with the same ``run_at``, ``run_kind`` and ``target`` skips steps that are already logged.
    Returns this run's log entries: the row count and control total of each output table, both collected during the
    write. The log table also records each step's duration and finish time.
    """
    period = get_run_period(run_kind, to_business_date(run_at))
    target = target or new_scratch_path(spark, "close")
    log_table = get_output_table(spark, target, CLOSE_LOG_TABLE)
    log_lock = Lock()
    is_current_run = (F.col("run_utc") == utc_literal(run_at)) & (
        F.col("run_kind") == run_kind
    )

    def run_step(step: CloseStep) -> None:
        start_time = time.monotonic()
        step.run()
        metadata = {
            "run_kind": run_kind,
            **period._asdict(),
            "seconds": time.monotonic() - start_time,
        }
        columns = {
            name: F.lit(value) for name, value in metadata.items()
        } | office_time_columns(utc_literal(run_at), "run")
        entries = union_by_name(
            *(_build_log_entry(spark, target, step, name) for name in step.tables)
        ).withColumns(columns)
        with log_lock:
            log_table.append(entries.withColumn("finished_at", F.current_timestamp()))
        logger.info("step %s took %.0f s", step.name, metadata["seconds"])

    completed = (
        {
            name
            for (name,) in log_table.read()
            .where(is_current_run)
            .select("step")
            .collect()
        }
        if log_table.exists()
        else set()
    )
    if completed:
        logger.info("resuming after the steps %s", ", ".join(sorted(completed)))
    steps = build_close_steps(spark, source, run_at, run_kind, target)
    run_concurrently(
        spark, [partial(run_step, step) for step in steps if step.name not in completed]
    )
    return log_table.read().where(is_current_run).drop("seconds", "finished_at")


def _build_log_entry(
    spark: SparkSession, target: str, step: CloseStep, name: str
) -> DataFrame:
    totals = get_output_table(spark, target, name).describe().totals
    return spark.range(0, 1, 1, 1).select(
        F.lit(step.name).alias("step"),
        F.lit(name).alias("table_name"),
        F.lit(totals["row_count"]).cast("bigint").alias("row_count"),
        F.lit(totals[step.control_total]).cast(MONEY).alias("control_total"),
    )
