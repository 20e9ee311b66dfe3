"""Incurred and paid losses. Claim movement amounts are unsigned; the financial category determines the sign."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.vocabulary import add_claim_codes
from bordereau.accounting.written import get_reportable_premium
from bordereau.defaults import AS_OF
from bordereau.functions.dates import truncate_to_month
from bordereau.functions.money import MONEY, total, totals
from bordereau.functions.policy_fields import IS_COMMITTED, report_day
from bordereau.operators.codes import decode, filter_in_code_list
from bordereau.operators.joins import distinct_keys_with_flag
from bordereau.operators.periods import (
    Period,
    assign_periods,
    distinct_periods,
    build_report_ranges,
    span,
)
from bordereau.sources.tables import read_codes, read_tables

# Each financial category maps to its offsetting category.
RESERVES = {"R": "C", "V": "N", "%": "^"}
PAYMENTS = {"P": "1"}
EXPENSES = {"E": "2"}
RECOVERIES = {"S": "3", "X": "4", "Y": "5"}


def signed_amount_sql(
    added: dict[str, str], subtracted: dict[str, str] | None = None
) -> str:
    """Return SQL for a movement's signed contribution to the net ``added`` minus the net ``subtracted`` categories."""
    subtracted = subtracted or {}
    positive_categories = ", ".join(
        f"'{category}'" for category in (*added, *subtracted.values())
    )
    negative_categories = ", ".join(
        f"'{category}'" for category in (*added.values(), *subtracted)
    )
    return f"CASE WHEN category IN ({positive_categories}) THEN amount WHEN category IN ({negative_categories}) THEN -amount END"


INCURRED = signed_amount_sql(RESERVES, RECOVERIES)
PAID = signed_amount_sql(PAYMENTS | EXPENSES, RECOVERIES)
GROSS_PAYMENTS = signed_amount_sql(PAYMENTS)

LOSS_MEASURES = {
    "incurred": INCURRED,
    "paid_loss": signed_amount_sql(PAYMENTS, RECOVERIES),
    "paid_expense": signed_amount_sql(EXPENSES),
}


def filter_valid_movements(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Return valid, unreversed movements of a known type with an approved or null status, adding ``category``."""
    valid_movements = claims.where(
        "sup_valid = '1' AND rev_trans_flg = '0' AND (approval_status = 'A' OR approval_status IS NULL)"
    )
    return decode(
        valid_movements,
        codes,
        "FINANCIAL_TYPE",
        "opr_type",
        "inner",
        category="maps_to",
    )


def filter_valid_company_movements(claims: DataFrame, codes: DataFrame) -> DataFrame:
    return filter_in_code_list(
        filter_valid_movements(claims, codes),
        codes.where("is_valid"),
        "COMPANY",
        "company",
    )


def get_reportable_movements(
    claims: DataFrame, codes: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return valid movements of valid companies and known coverages, with report codes, once per matching period."""
    return assign_periods(
        add_claim_codes(filter_valid_company_movements(claims, codes), codes, "inner"),
        "acc_date",
        periods,
    )


def get_claim_premium_activity(
    versions: DataFrame,
    lines: DataFrame,
    claims: DataFrame,
    codes: DataFrame,
    period: Period,
) -> DataFrame:
    """Return all reportable premium for a period, subtotalled per policy for those with a claim movement in it."""
    period_claims = claims.where(period.holds("acc_date"))
    return get_reportable_premium(versions, lines, codes, period, traced=period_claims)


def aggregate_losses_by_period(
    claims: DataFrame,
    codes: DataFrame,
    periods: Sequence[Period],
    premium_activity: DataFrame | None = None,
    per_policy: bool = False,
) -> DataFrame:
    """Aggregate incurred loss, paid loss, paid expense and total ``paid`` by period, company, line, state and coverage.

    If ``premium_activity`` (``policy_number``, ``report_day``) is given, as in the monthly reports, a movement is
    included only in periods in which its policy also wrote premium. ``per_policy`` also groups by policy number.
    """
    grain = (*Period._fields, "company", "lob", "state", "coverage")
    amounts = get_reportable_movements(claims, codes, periods).selectExpr(
        *grain,
        "policy_number",
        *(f"{amount_sql} AS {name}" for name, amount_sql in LOSS_MEASURES.items()),
    )
    if premium_activity is not None:
        active_days = premium_activity.select("policy_number", "report_day").distinct()
        active_periods = assign_periods(active_days, "report_day", periods)
        subtotals = amounts.groupBy(*grain, "policy_number").agg(
            *totals(*LOSS_MEASURES)
        )
        amounts = subtotals.join(
            active_periods, ["policy_number", *Period._fields], "left_semi"
        )
    return (
        amounts.groupBy(*grain, *(["policy_number"] if per_policy else []))
        .agg(*totals(*LOSS_MEASURES))
        .selectExpr("*", f"CAST(paid_loss + paid_expense AS {MONEY}) AS paid")
    )


def incurred_and_paid_losses(
    spark: SparkSession, source: str, as_of: date = AS_OF, require_premium: bool = True
) -> DataFrame:
    """Report incurred and paid losses net of recoveries, by period, company, line, state and coverage.

    With ``require_premium``, as in the experience report, each period includes only policies that wrote premium in it.
    """
    versions, lines, claims = read_tables(
        spark, source, "policy_versions", "vehicle_coverages", "claim_ledger"
    )
    codes = read_codes(spark, source)
    periods = distinct_periods(build_report_ranges(as_of))
    premium_activity = (
        get_claim_premium_activity(versions, lines, claims, codes, span(periods))
        if require_premium
        else None
    )
    return aggregate_losses_by_period(claims, codes, periods, premium_activity).drop(
        "paid_loss", "paid_expense"
    )


def losses_without_premium_activity(spark: SparkSession, source: str) -> DataFrame:
    """Report paid losses excluded from the monthly reports because the policy wrote no premium in that month."""
    claims, versions, lines = read_tables(
        spark, source, "claim_ledger", "policy_versions", "vehicle_coverages"
    )
    codes = read_codes(spark, source)
    refs_with_premium = (
        filter_in_code_list(lines, codes, "RATE_GROUP", "name")
        .select("policy_ref")
        .distinct()
    )
    premium_activity = (
        versions.where(IS_COMMITTED)
        .select("policy_ref", "policy_number", report_day())
        .join(refs_with_premium, "policy_ref")
        .withColumn("period_start", truncate_to_month("report_day"))
    )
    join_keys = ["policy_number", "period_start"]
    payments = (
        filter_valid_company_movements(claims.where("acc_date IS NOT NULL"), codes)
        .where(F.col("category").isin(*PAYMENTS, *PAYMENTS.values()))
        .groupBy(
            "policy_number",
            truncate_to_month("acc_date").alias("period_start"),
            "state",
        )
        .agg(F.expr("count(*) AS movements"), total(GROSS_PAYMENTS).alias("paid"))
    )
    return (
        payments.join(
            distinct_keys_with_flag(premium_activity, join_keys, "reported"),
            join_keys,
            "left",
        )
        .groupBy("period_start", "state")
        .agg(
            F.expr("sum(movements) AS movements"),
            *totals("paid"),
            F.expr("sum(if(reported, 0, movements)) AS left_out_movements"),
            total("paid", "reported IS NULL").alias("left_out_paid"),
        )
    )
