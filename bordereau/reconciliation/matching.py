"""Row-level reconciliation. Within a policy, the k-th occurrence of an amount matches the k-th in the other ledger."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bordereau.functions.money import total
from bordereau.operators.ordering import ROW_COUNT, MergeableAggregate, sequence_rows
from bordereau.operators.skew import HotKeys, find_hot_keys, salted_join
from bordereau.reconciliation.ledgers import (
    IS_BILLING_SOURCE,
    IS_POLICY_SOURCE,
    TERM_KEY,
    union_term_amounts,
)
from bordereau.sources.tables import read_table, read_tables

_CATEGORY_EXPR = """
    CASE WHEN is_reversal THEN 'Reversal'
         WHEN is_zero_reversal THEN 'Zero Reversal'
         WHEN is_duplicate THEN 'Duplicate'
         ELSE 'True Mismatch' END
"""


def find_unmatched_rows(
    ledger: DataFrame,
    tie_breakers: tuple[str, ...] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the unmatched rows with their ``occurrence``, reversal and duplicate flags, and ``category``.

    ``ledger`` must have ``source`` (Policy or Billing), ``policy_number``, ``amount``, ``transaction_date`` and
    ``effective_date``, and is scanned several times. Dates order the occurrences but are not part of the match key.
    Null amounts never match.

    A reversal is an amount that is unmatched with both signs. A zero reversal is a zero amount in a policy that has
    a reversal. A duplicate has the same two dates as an earlier unmatched occurrence. Pass ``hot_keys`` to skip
    skew detection on ``policy_number``.
    """
    hot_keys = (
        find_hot_keys(ledger, ["policy_number"]) if hot_keys is None else hot_keys
    )
    order_by = [
        F.asc_nulls_last(name)
        for name in ("transaction_date", "effective_date", *tie_breakers)
    ]
    candidates = salted_join(
        ledger,
        _find_unbalanced_amounts(ledger),
        ["policy_number", "amount"],
        hot=hot_keys,
        null_safe=True,
    )
    occurrences = sequence_rows(
        candidates.withColumn("dates", F.struct("transaction_date", "effective_date")),
        ["policy_number", "amount", "source"],
        order_by,
        behind=["dates"],
        hot=hot_keys,
    )
    return (
        occurrences.where("position > pairs")
        .selectExpr(
            "* EXCEPT (position, pairs, dates, previous_dates)",
            "int(position) AS occurrence",
            "position > pairs + 1 AND dates <=> previous_dates AS is_duplicate",
        )
        .withColumn("category", F.expr(_CATEGORY_EXPR))
    )


def _find_unbalanced_amounts(ledger: DataFrame) -> DataFrame:
    """Return each policy and amount that has unmatched rows, with its count of matched ``pairs`` and reversal flags."""
    # Each window partition holds at most two rows: an amount and its negation.
    sign_count = F.count("amount").over(
        Window.partitionBy("policy_number", F.abs("amount"))
    )
    unbalanced_amounts = (
        ledger.groupBy("policy_number", "amount")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(
                f"nvl2(amount, least(count_if({IS_POLICY_SOURCE}), count_if({IS_BILLING_SOURCE})), 0) AS pairs"
            ),
        )
        .where("copies > 2 * pairs")
        .withColumn("is_reversal", sign_count == 2)
    )
    zero_reversals = unbalanced_amounts.where("is_reversal").selectExpr(
        "policy_number", "0 AS amount", "true AS is_zero_reversal"
    )
    return (
        unbalanced_amounts.join(
            zero_reversals.distinct(), ["policy_number", "amount"], "left"
        )
        .fillna({"is_zero_reversal": False})
        .drop("copies")
    )


def net_zero_reversals(spark: SparkSession, source: str) -> DataFrame:
    """Return the terms whose unmatched amounts net to zero in each ledger and therefore need no follow-up."""
    count_differences = (
        union_term_amounts(
            *read_tables(spark, source, "policy_versions", "billing_transactions")
        )
        .where("amount IS NOT NULL")
        .groupBy(*TERM_KEY, "amount")
        .agg(F.expr(f"sum(if({IS_POLICY_SOURCE}, 1, -1)) AS surplus"))
        .where("surplus != 0")
    )
    # Amounts that net to zero include both signs if and only if one of them is positive.
    return (
        count_differences.groupBy(*TERM_KEY)
        .agg(
            F.expr("sum(greatest(surplus, 0)) AS policy_unmatched"),
            F.expr("sum(greatest(-surplus, 0)) AS billing_unmatched"),
            total("amount * abs(surplus)", "amount > 0").alias("reversed_amount"),
            total("amount * surplus", "surplus > 0").alias("policy_net"),
            total("amount * surplus", "surplus < 0").alias("billing_net"),
        )
        .where("policy_net = 0 AND billing_net = 0 AND reversed_amount > 0")
        .drop("policy_net", "billing_net")
    )


def duplicate_billing_postings(spark: SparkSession, source: str) -> DataFrame:
    """Return every posting of a billing transaction after the first. These duplicates overstate premium."""
    keys = [*TERM_KEY, "endorsement_date", "premium"]
    postings = read_table(spark, source, "billing_transactions").select(
        *keys, "time_stamp"
    )
    group_aggregates = {
        "copies": ROW_COUNT,
        "first_time_stamp": MergeableAggregate("min", "time_stamp"),
    }
    return (
        sequence_rows(
            postings, keys, [F.asc_nulls_last("time_stamp")], overall=group_aggregates
        )
        .where("position > 1")
        .selectExpr(
            *keys,
            "int(position) AS copy_no",
            "copies",
            "time_stamp",
            "first_time_stamp",
        )
    )
