"""Premium ledger: coverage premium by disposition, published only if no lines were dropped or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.vocabulary import report_coverage
from bordereau.functions.dates import truncate_to_month
from bordereau.functions.money import total
from bordereau.functions.policy_fields import IS_COMMITTED, report_day
from bordereau.functions.policy_numbers import policy_state
from bordereau.operators.skew import find_hot_keys, salted_join
from bordereau.sources.controls import ControlTotals, ObservedTotals
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_tables

_DISPOSITION_SQL = f"CASE WHEN {IS_COMMITTED} THEN nvl2(report_day, 'booked', 'undated') ELSE 'not_committed' END"


def balanced_premium_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all coverage premium by month, state, coverage and disposition, provided it balances with the source lines.

    A line's disposition is ``booked``, ``undated``, ``not_committed`` or ``no_version``. The line count and premium
    total are observed on read and again on write, in a single pass. If they differ, for example because a duplicate
    version fans out the join, ``ControlTotalError`` is raised and the previous ledger is left unchanged.
    """
    versions, lines = read_tables(spark, source, "policy_versions", "vehicle_coverages")
    lines = lines.select("policy_ref", "name", "effective_premium")
    source_totals = ObservedTotals(
        lines, {"lines": "count(*)", "premium": "coalesce(sum(effective_premium), 0)"}
    )
    bookings = versions.select(
        "policy_ref", "txn_status", policy_state(), report_day()
    ).select(
        "policy_ref",
        truncate_to_month("report_day").alias("period_start"),
        "policy_state",
        F.expr(_DISPOSITION_SQL).alias("found"),
    )
    ledger = (
        salted_join(
            source_totals.rows,
            bookings,
            ["policy_ref"],
            "left",
            hot=find_hot_keys(lines, ["policy_ref"]),
        )
        .groupBy(
            "period_start",
            "policy_state",
            report_coverage(),
            F.expr("nvl(found, 'no_version') AS disposition"),
        )
        .agg(F.expr("count(*) AS lines"), total("effective_premium").alias("premium"))
    )
    table = get_output_table(spark, target, "premium_ledger")
    table.replace(
        ledger,
        controls=ControlTotals(
            {name: f"coalesce(sum({name}), 0)" for name in ("lines", "premium")},
            source_totals,
        ),
    )
    return table.read()
