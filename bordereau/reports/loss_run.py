"""Loss run report: claim amounts joined to the policy version in effect when each claim was first booked."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.losses import (
    LOSS_MEASURES,
    RECOVERIES,
    filter_valid_company_movements,
    signed_amount_sql,
)
from bordereau.defaults import AS_OF
from bordereau.functions.money import total
from bordereau.functions.policy_fields import IS_CANCELLATION
from bordereau.operators.joins import distinct_keys_with_flag
from bordereau.operators.ordering import join_as_of
from bordereau.operators.skew import salted_join
from bordereau.policies.history import TRANSACTION_ORDER, filter_dated_versions
from bordereau.sources.scratch import materialize_sized
from bordereau.sources.tables import read_codes, read_tables

_COVERAGE_STATUS_EXPR = f"""
    CASE WHEN policy_ref IS NULL THEN 'no_version'
         WHEN {IS_CANCELLATION} THEN 'cancelled'
         WHEN (expiration_date > first_booked) IS NOT TRUE THEN 'expired'
         WHEN is_carried THEN 'in_force'
         ELSE 'not_carried' END AS cover
"""


def aggregate_claim_totals(movements: DataFrame) -> DataFrame:
    """Aggregate categorised movements into a count, booking dates and net amounts per claim, policy and coverage."""
    amount_exprs = LOSS_MEASURES | {"recoveries": signed_amount_sql(RECOVERIES)}
    return movements.groupBy("claim_number", "policy_number", "cov_code").agg(
        F.expr("count(*) AS movements"),
        F.expr("min(acc_date) AS first_booked"),
        F.expr("max(acc_date) AS last_booked"),
        *(
            total(amount_exprs[name]).alias(name)
            for name in ("paid_loss", "paid_expense", "recoveries", "incurred")
        ),
    )


def get_covered_claim_codes(coverages: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the distinct ``cov_code`` values each policy version covers, by coverage name or statistical code."""
    code_lookup = codes.where("code_type = 'COVERAGE'").selectExpr(
        "maps_to AS name", "code"
    )
    mapped_coverages = coverages.select("policy_ref", "name").join(
        code_lookup, "name", "left"
    )
    coverage_codes = mapped_coverages.selectExpr(
        "policy_ref", "explode(array(name, code)) AS cov_code"
    ).dropna()
    return distinct_keys_with_flag(
        coverage_codes, ["policy_ref", "cov_code"], "is_carried"
    )


def claim_loss_run(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Return paid, recovered and incurred amounts before ``as_of`` per claim and coverage, with the coverage status."""
    ledger, versions, coverages = read_tables(
        spark, source, "claim_ledger", "policy_versions", "vehicle_coverages"
    )
    codes = read_codes(spark, source)
    claim_movements = ledger.where(
        f"claim_number IS NOT NULL AND acc_date < DATE'{as_of}'"
    )
    claims = materialize_sized(
        aggregate_claim_totals(filter_valid_company_movements(claim_movements, codes))
    )
    dated_versions = filter_dated_versions(versions).select(
        "policy_number",
        "txn_effective_date",
        *TRANSACTION_ORDER,
        "agency_code",
        "txn_type",
        "expiration_date",
    )
    claims_with_version = join_as_of(
        claims,
        "first_booked",
        dated_versions,
        "txn_effective_date",
        ["policy_number"],
        TRANSACTION_ORDER,
    )
    covered_codes = get_covered_claim_codes(coverages, codes)
    claims_with_coverage = salted_join(
        materialize_sized(claims_with_version),
        covered_codes,
        ["policy_ref", "cov_code"],
        "left",
    )
    return claims_with_coverage.selectExpr(
        *claims.columns, "policy_ref", "agency_code", _COVERAGE_STATUS_EXPR
    )
