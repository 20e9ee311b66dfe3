"""Trucking premium statement: each policy as of a date, with premium split pro rata into earned and unearned."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF
from bordereau.functions.money import MONEY, format_currency
from bordereau.functions.policy_fields import (
    IS_CANCELLATION,
    IS_COMMITTED_TRIMMED,
    TERM_DAYS,
)
from bordereau.operators.codes import decode
from bordereau.operators.ordering import get_latest_records
from bordereau.policies.history import TRANSACTION_ORDER
from bordereau.sources.catalog import publish_view
from bordereau.sources.tables import read_codes, read_table, read_tables

POLICY_KEY = ("policy_number", "policy_ref")

# Auto liability, physical damage, personal injury protection, general liability and inland marine.
COVERAGE_GROUPS = ("al", "pd", "pip", "gl", "im")
PREMIUM_COLUMNS = tuple(
    f"{measure}_{suffix}"
    for suffix in ("total", *COVERAGE_GROUPS)
    for measure in ("written", "earned", "unearned")
)
PROFILE_COLUMNS = ("billing_plan", "city", "state", "provider_names")
TRUCK_COLUMNS = (
    "trucks",
    "start_date",
    "stop_date",
    "cancellation_date",
    "prorated_trucks",
)

_TERM_COLUMNS = ("txn_type", "txn_effective_date", "effective_date", "expiration_date")
_PREMIUM_INPUTS = (
    "annual_premium",
    "premium_factors",
    "new_business_rate",
    "renewal_rate",
)
_PROFILE_INPUTS = ("billing_plans", "addresses", "providers")
_TRUCK_INPUTS = ("effective_premium_with_fees",)
_WRITTEN_GROUP_COLUMNS = tuple(f"written_{group}" for group in COVERAGE_GROUPS)

# Business rules as SQL expressions, shared by the jobs in this module and the ``trucking_statement`` SQL function.
_STATEMENT_FILTER = (
    f"product = 'Trucking' AND {IS_COMMITTED_TRIMMED} AND policy_number IS NOT NULL"
)
_EARNED_UNTIL_TEMPLATE = (
    "if(expiration_date > {0}, {0}, expiration_date) AS earned_until".format
)
_EARNED_DAYS_EXPR = "datediff(earned_until, effective_date)"
_COMMISSION_RATE_EXPR = "if(txn_type = 'Renewal', renewal_rate, new_business_rate)"
# The sum is 0 if a coverage group has no premium factors, but null if the policy has none at all.
_GROUP_SUM_EXPRS = tuple(
    f"""if(count(slot) > 0, CAST(coalesce(sum(if(coverage_group = '{group.upper()}', factor.annual_premium, 0)), 0)
                                 AS {MONEY}), NULL) AS written_{group}"""
    for group in COVERAGE_GROUPS
)
_PREMIUM_SPLIT_EXPRS = (
    f"{_EARNED_DAYS_EXPR} AS earned_days",
    *(
        f"CAST(try_divide(written_{suffix} * ({days}), {TERM_DAYS}) AS {MONEY}) AS {measure}_{suffix}"
        for suffix in ("total", *COVERAGE_GROUPS)
        for measure, days in (
            ("earned", _EARNED_DAYS_EXPR),
            ("unearned", f"{TERM_DAYS} - {_EARNED_DAYS_EXPR}"),
        )
    ),
    f"{_COMMISSION_RATE_EXPR} AS commission_rate",
    f"CAST(nullif(written_total * {_COMMISSION_RATE_EXPR}, 0) / 100 AS {MONEY}) AS commission",
    "concat_ws('', year(effective_date), ' - ', year(expiration_date)) AS term_group",
)

_COMPANY_ADDRESS_EXPR = """
    array_max(transform(addresses, (a, slot) ->
        if(a.description = 'Company Address' AND a.segment_id IS NOT NULL,
           (a.segment_id AS segment_id, slot AS slot, a.city AS city, a.city_code AS state), NULL)))"""
_PROVIDER_NAME_EXPR = "if(upper(trim(p.name)) = 'OTHER' AND trim(p.other_name) != '', trim(p.other_name), p.name)"
_PROFILE_EXPRS = (
    """CASE WHEN array_contains(billing_plans, 'Settlement Deduction') THEN 'Settlement Deduction'
            WHEN exists(billing_plans, p -> p IN ('Monthly', 'Weekly') OR contains(p, 'Direct Bill')) THEN 'Direct Bill'
            WHEN array_size(billing_plans) > 0 THEN '' END AS billing_plan""",
    f"{_COMPANY_ADDRESS_EXPR}.city AS city",
    f"{_COMPANY_ADDRESS_EXPR}.state AS state",
    f"""concat_ws(', ', sort_array(transform(providers, p -> (p.name AS name, {_PROVIDER_NAME_EXPR} AS shown))).shown)
        AS provider_names""",
)

_IS_ACTIVE_TRUCK = "status IN ('Active', 'Valid')"
_START_DATE_EXPR = "if(txn_type = 'Endorsement' AND effective_premium_with_fees != 0, txn_effective_date, effective_date)"
_STOP_DATE_EXPR = f"if({IS_CANCELLATION}, txn_effective_date, earned_until)"
_TRUCK_DAYS_EXPR = f"CAST(fleet_size * datediff({_STOP_DATE_EXPR}, {_START_DATE_EXPR}) AS decimal(20,0))"
_TRUCK_COUNT_EXPRS = (
    "coalesce(fleet_size, 0) AS trucks",
    f"{_START_DATE_EXPR} AS start_date",
    f"{_STOP_DATE_EXPR} AS stop_date",
    f"if({IS_CANCELLATION}, txn_effective_date, NULL) AS cancellation_date",
    f"CAST(coalesce(try_divide({_TRUCK_DAYS_EXPR}, {TERM_DAYS}), 0) AS {MONEY}) AS prorated_trucks",
)


def get_effective_versions(
    versions: DataFrame, as_of: date, *extra_columns: str
) -> DataFrame:
    """Return each trucking policy's latest committed version effective before ``as_of``, with ``extra_columns``."""
    trucking_versions = versions.where(
        f"{_STATEMENT_FILTER} AND txn_effective_date < DATE'{as_of}'"
    )
    latest_versions = get_latest_records(
        trucking_versions.select(
            *POLICY_KEY, "txn_number", *_TERM_COLUMNS, *extra_columns
        ),
        ["policy_number"],
        TRANSACTION_ORDER,
    )
    return latest_versions.selectExpr("*", _EARNED_UNTIL_TEMPLATE(f"DATE'{as_of}'"))


def with_premium_split(effective_versions: DataFrame, codes: DataFrame) -> DataFrame:
    """Add written, earned and unearned premium in total and per coverage group, and the commission.

    Premium is earned on a straight-line basis from the start of the term, even after a cancellation.
    """
    factors = effective_versions.selectExpr(
        "* EXCEPT (premium_factors)",
        "posexplode_outer(premium_factors) AS (slot, factor)",
    )
    return (
        decode(factors, codes, "TRUCK_GROUP", "factor.name", coverage_group="maps_to")
        .groupBy(
            *(name for name in effective_versions.columns if name != "premium_factors")
        )
        .agg(F.expr("annual_premium AS written_total"), *map(F.expr, _GROUP_SUM_EXPRS))
        .selectExpr("*", *_PREMIUM_SPLIT_EXPRS)
    )


def with_profile(effective_versions: DataFrame) -> DataFrame:
    """Add the billing plan, the city and state of the company address, and the logistics providers."""
    return effective_versions.selectExpr("*", *_PROFILE_EXPRS)


def with_truck_counts(effective_versions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add the truck count, both raw and prorated by the exposed fraction of the term."""
    fleet_sizes = (
        vehicles.where(_IS_ACTIVE_TRUCK)
        .groupBy("policy_ref")
        .agg(F.expr("count(*) AS fleet_size"))
    )
    return effective_versions.join(fleet_sizes, "policy_ref", "left").selectExpr(
        "* EXCEPT (fleet_size)", *_TRUCK_COUNT_EXPRS
    )


def build_statement_query(
    as_of: str, versions_table: str, vehicles_table: str, codes: str
) -> str:
    """Build one SQL query for the full statement, including each policy's account.

    The arguments are SQL fragments: a date expression and three table references. Coverage group sums and truck counts
    are left-joined with one row per version, so Spark eliminates those joins if the caller does not use their columns.
    """
    version_columns = (
        "policy_ref",
        "account_number",
        *_TERM_COLUMNS,
        *_PREMIUM_INPUTS,
        *_PROFILE_INPUTS,
        *_TRUCK_INPUTS,
    )
    select_exprs = (
        *POLICY_KEY,
        "account_number",
        "written_total",
        *_WRITTEN_GROUP_COLUMNS,
        *_PREMIUM_SPLIT_EXPRS,
        *_PROFILE_EXPRS,
        *_TRUCK_COUNT_EXPRS,
    )
    return f"""
        WITH chosen AS (
            SELECT policy_number, max_by(struct({", ".join(version_columns)}), struct({", ".join(TRANSACTION_ORDER)})) AS version
            FROM {versions_table} WHERE {_STATEMENT_FILTER} AND txn_effective_date < {as_of}
            GROUP BY policy_number
        ), standing AS (
            SELECT *, annual_premium AS written_total, {_EARNED_UNTIL_TEMPLATE(as_of)}
            FROM (SELECT policy_number, version.* FROM chosen)
        ), by_group AS (
            SELECT policy_ref, {", ".join(_GROUP_SUM_EXPRS)}
            FROM (SELECT policy_ref, posexplode(premium_factors) AS (slot, factor) FROM {versions_table} WHERE {_STATEMENT_FILTER})
            LEFT JOIN (SELECT code, maps_to AS coverage_group FROM {codes} WHERE code_type = 'TRUCK_GROUP')
                ON code = factor.name
            GROUP BY policy_ref
        ), fleets AS (
            SELECT policy_ref, count(*) AS fleet_size FROM {vehicles_table} WHERE {_IS_ACTIVE_TRUCK} GROUP BY policy_ref
        )
        SELECT {", ".join(select_exprs)}
        FROM standing LEFT JOIN by_group USING (policy_ref) LEFT JOIN fleets USING (policy_ref)
    """


def trucking_policy_profile(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each trucking policy's billing plan, company address and logistics providers."""
    effective_versions = get_effective_versions(
        read_table(spark, source, "policy_versions"), as_of, *_PROFILE_INPUTS
    )
    return with_profile(effective_versions).select(*POLICY_KEY, *PROFILE_COLUMNS)


def prorated_truck_count(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the truck count per policy, prorated by the exposed fraction of the term."""
    versions, vehicles = read_tables(spark, source, "policy_versions", "vehicles")
    effective_versions = get_effective_versions(versions, as_of, *_TRUCK_INPUTS)
    return with_truck_counts(effective_versions, vehicles).select(
        *POLICY_KEY, *TRUCK_COLUMNS
    )


def trucking_statement_as_printed(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the full statement, including profile and truck counts, as a view formatted for display.

    Amounts are formatted as currency strings and the commission rate as a fraction.
    """
    versions, vehicles = read_tables(spark, source, "policy_versions", "vehicles")
    effective_versions = get_effective_versions(
        versions, as_of, *_PREMIUM_INPUTS, *_PROFILE_INPUTS, *_TRUCK_INPUTS
    )
    versions_with_profile = with_profile(effective_versions).drop(*_PROFILE_INPUTS)
    statement = with_truck_counts(
        with_premium_split(versions_with_profile, read_codes(spark, source)), vehicles
    )
    formatted_columns = {
        name: format_currency(name) for name in (*PREMIUM_COLUMNS, "commission")
    }
    formatted_columns["commission_rate"] = F.expr(
        f"string(CAST(commission_rate / 100 AS {MONEY}))"
    )
    term_columns = ("effective_date", "expiration_date", "term_group", "earned_days")
    formatted_statement = statement.withColumns(formatted_columns).select(
        *POLICY_KEY, *term_columns, *PROFILE_COLUMNS, *TRUCK_COLUMNS, *formatted_columns
    )
    return publish_view(
        formatted_statement.fillna("", ["commission", "commission_rate"]),
        "trucking_statement_as_printed",
    )


def trucking_premium_statement(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return written, earned and unearned premium per trucking policy and coverage group, with commission.

    Also publishes the view ``trucking_statement_as_printed`` for the same date.
    """
    trucking_statement_as_printed(spark, source, as_of)
    effective_versions = get_effective_versions(
        read_table(spark, source, "policy_versions"), as_of, *_PREMIUM_INPUTS
    )
    return (
        with_premium_split(effective_versions, read_codes(spark, source))
        .select(
            *POLICY_KEY,
            "term_group",
            "earned_days",
            *PREMIUM_COLUMNS,
            "commission_rate",
            "commission",
        )
        .withColumn("earned_text", format_currency("earned_total"))
    )
