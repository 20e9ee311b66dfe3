"""Catastrophe exposure reports: garaging locations of vehicles with comprehensive and collision coverage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF, QUARTER_END
from bordereau.functions.money import MONEY, totals
from bordereau.functions.policy_fields import IS_COMMITTED
from bordereau.functions.policy_numbers import policy_state
from bordereau.functions.text import after_first_word, first_word, is_digits
from bordereau.operators.codes import filter_not_in_code_list
from bordereau.operators.key_filter import KeyFilter
from bordereau.operators.ordering import get_latest_records
from bordereau.operators.skew import salted_join
from bordereau.policies.current import (
    ISSUED_NUMBER_LENGTH,
    IS_OWNER_POLICY,
    get_active_policy_numbers,
)
from bordereau.policies.history import EFFECTIVE_DATE_ORDER, filter_dated_versions
from bordereau.sources.catalog import publish_view
from bordereau.sources.scratch import materialize_sized
from bordereau.sources.tables import read_codes, read_named_table, read_tables

VEHICLE_KEY = ["policy_ref", "unit_id"]
IS_PHYSICAL_DAMAGE = "description IN ('COMP', 'COLL')"
IS_COVERED_VEHICLE = (
    "status = 'Valid' AND is_deleted = '0' AND otc_deductible != 'NoCov'"
)
HAS_ISSUED_NUMBER = f"length(rtrim(policy_number)) >= {ISSUED_NUMBER_LENGTH}"

_INPUT_TABLES = ("policy_versions", "policy_current", "vehicles", "vehicle_coverages")
_VERSION_COLUMNS = (
    "policy_number",
    "policy_ref",
    "policy_status",
    "txn_type",
    "txn_effective_date",
    "agent_code",
)
_DEDUCTIBLE_COLUMNS = ("coll_deductible", "otc_deductible")
_GARAGE_COLUMNS = ("county", "city", "postal_code")


def get_physical_damage_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct comprehensive and collision premiums of each vehicle."""
    return (
        lines.where(f"{IS_PHYSICAL_DAMAGE} AND unit_id IS NOT NULL")
        .select(*VEHICLE_KEY, "description", "premium")
        .distinct()
    )


def build_exposure_lines(
    versions: DataFrame,
    policy_keys: DataFrame,
    covered_vehicles: DataFrame,
    damage_lines: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the latest eligible version of each policy in ``policy_keys``, joined to its vehicles and damage lines.

    ``policy_keys`` holds distinct policy numbers. A version is eligible only if it has a covered vehicle with a row
    in ``damage_lines``, so an older version may be selected. Vehicles and lines are joined once, for the requested
    policies only, and that join is reused both to select the version and to build the output.
    """
    candidate_versions = (
        versions.where(f"{HAS_ISSUED_NUMBER} AND txn_effective_date <= DATE'{as_of}'")
        .where(
            f"{IS_COMMITTED} OR txn_status = 'Voided' AND txn_type IN ('Cancellation', 'Reinstate')"
        )
        .select(*_VERSION_COLUMNS)
    )
    requested_versions = salted_join(
        candidate_versions, policy_keys, ["policy_number"], "left_semi"
    )
    # Both sides are reshuffled for the join on policy_ref, so AQE can split partitions skewed by a large fleet.
    vehicle_lines = materialize_sized(
        covered_vehicles.join(requested_versions, "policy_ref").join(
            damage_lines, VEHICLE_KEY
        )
    )
    order_by = ["txn_effective_date", "policy_ref"]
    latest_versions = get_latest_records(
        vehicle_lines.select("policy_number", *order_by).distinct(),
        ["policy_number"],
        order_by,
    )
    return salted_join(
        vehicle_lines, latest_versions.select("policy_ref"), ["policy_ref"], "left_semi"
    )


def filter_covered_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return the vehicles with physical damage coverage, with their deductibles parsed as amounts."""
    return vehicles.where(IS_COVERED_VEHICLE).withColumns(
        {name: _parse_deductible(name) for name in _DEDUCTIBLE_COLUMNS}
    )


def _parse_deductible(name: str) -> Column:
    return F.when(F.col(name) == "NoCov", 0).when(
        is_digits(name), F.col(name).try_cast(MONEY)
    )


def aggregate_vehicle_exposure(
    versions: DataFrame,
    policy_keys: DataFrame,
    vehicles: DataFrame,
    lines: DataFrame,
    as_of: date,
) -> DataFrame:
    """Run ``build_exposure_lines`` at vehicle level, with total premium, a coverage label and maximum deductibles."""
    label_expr = """CASE WHEN every(description = 'COMP') THEN 'COMP'
                    WHEN every(description = 'COLL') THEN 'COLL'
                    ELSE 'COMP+COLL' END AS description"""
    vehicle_premiums = (
        get_physical_damage_lines(lines)
        .groupBy(*VEHICLE_KEY)
        .agg(F.expr(label_expr), F.expr(f"CAST(sum(premium) AS {MONEY}) premium"))
    )
    vehicle_columns = (*VEHICLE_KEY, "model_year", *_GARAGE_COLUMNS)
    covered_vehicles = (
        filter_covered_vehicles(vehicles)
        .groupBy(*vehicle_columns)
        .agg(*(F.max(name).alias(name) for name in _DEDUCTIBLE_COLUMNS))
    )
    exposure = build_exposure_lines(
        versions, policy_keys, covered_vehicles, vehicle_premiums, as_of
    )
    return exposure.select(
        "policy_number",
        *vehicle_columns,
        "agent_code",
        "description",
        "premium",
        *_DEDUCTIBLE_COLUMNS,
    )


def cat_exposure_detail(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish each active owner policy's vehicles with premium per coverage line, deductibles and garaging address."""
    versions, current_policies, vehicles, lines = read_tables(
        spark, source, *_INPUT_TABLES
    )
    codes = read_codes(spark, source)
    damage_lines = get_physical_damage_lines(lines.where("premium != 0"))
    active_versions = filter_not_in_code_list(
        versions, codes, "ENDED_STATUS", "policy_status"
    )
    vehicle_columns = (
        *_DEDUCTIBLE_COLUMNS,
        "model_year",
        "symbol_coll",
        "symbol_otc",
        "street_number",
        "street_name",
        *_GARAGE_COLUMNS,
    )
    covered_vehicles = (
        filter_covered_vehicles(vehicles)
        .withColumns(
            {
                "street_number": first_word("street"),
                "street_name": after_first_word("street"),
            }
        )
        .select(*VEHICLE_KEY, *vehicle_columns)
        .distinct()
    )
    exposure = build_exposure_lines(
        active_versions,
        get_active_policy_numbers(current_policies, codes, owners_only=True),
        covered_vehicles,
        damage_lines,
        as_of,
    )
    report = exposure.select(
        *_VERSION_COLUMNS, "unit_id", "description", "premium", *vehicle_columns
    )
    return publish_view(report, "cat_exposure_detail")


def cat_exposure_by_vehicle(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the per-vehicle exposure of active owner policies, combining comprehensive and collision premiums."""
    versions, current_policies, vehicles, lines = read_tables(
        spark, source, *_INPUT_TABLES
    )
    active_policy_numbers = get_active_policy_numbers(
        current_policies, read_codes(spark, source), owners_only=True
    )
    report = aggregate_vehicle_exposure(
        versions, active_policy_numbers, vehicles, lines.where("premium != 0"), as_of
    )
    return publish_view(report, "cat_exposure_by_vehicle")


def cat_exposure_ended(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    cutoff: date = QUARTER_END,
    policy_numbers: Sequence[str] | None = None,
    policy_table: str | None = None,
) -> DataFrame:
    """Publish the per-vehicle exposure of owner policies bound by ``cutoff`` and cancelled or expired after it.

    To restrict the report, pass a short list of ``policy_numbers`` or a ``policy_table`` of any size: the path
    or ``catalog:<name>`` of a table with a ``policy_number`` column. The vehicles and coverage lines of other
    policies are then pruned before the shuffles.
    """
    versions, current_policies, vehicles, lines = read_tables(
        spark, source, *_INPUT_TABLES
    )
    ended_policies = current_policies.where(
        f"policy_status IN ('Policy Cancelled', 'Expired') AND txn_date > DATE'{cutoff}' AND {IS_OWNER_POLICY}"
    )
    policy_keys = ended_policies.select("policy_number").distinct()
    if policy_numbers is not None:
        policy_keys = policy_keys.where(
            F.col("policy_number").isin(list(policy_numbers))
        )
    if policy_table:
        requested_keys = (
            read_named_table(spark, policy_table).select("policy_number").distinct()
        )
        policy_keys = policy_keys.join(requested_keys, "policy_number")
    if policy_numbers is not None or policy_table:
        versions = KeyFilter(policy_keys).candidates(versions)
        vehicles, lines = map(
            KeyFilter(versions.select("policy_ref")).candidates, (vehicles, lines)
        )
    report = aggregate_vehicle_exposure(
        versions.where(f"bind_date <= DATE'{cutoff}'"),
        policy_keys,
        vehicles,
        lines,
        as_of,
    )
    return publish_view(report, "cat_exposure_ended")


def top_exposure_postal_codes(
    spark: SparkSession, source: str, as_of: date = AS_OF, top: int = 10
) -> DataFrame:
    """Return each state's ``top`` garaging postal codes, ranked by in-force physical damage premium."""
    versions, vehicles, lines = read_tables(
        spark, source, "policy_versions", "vehicles", "vehicle_coverages"
    )
    effective_versions = filter_dated_versions(versions).where(
        f"txn_effective_date <= DATE'{as_of}'"
    )
    in_force_versions = get_latest_records(
        effective_versions.select(
            "policy_number", *EFFECTIVE_DATE_ORDER, "txn_type", "expiration_date"
        ),
        ["policy_number"],
        EFFECTIVE_DATE_ORDER,
    ).where(f"txn_type != 'Cancellation' AND expiration_date > DATE'{as_of}'")
    vehicle_postal_codes = (
        vehicles.where(
            "status = 'Valid' AND is_deleted = '0' AND postal_code IS NOT NULL"
        )
        .groupBy(*VEHICLE_KEY)
        .agg(F.expr("left(min(postal_code), 5) AS postal_code"))
    )
    vehicle_premiums = (
        get_physical_damage_lines(lines.where("premium > 0"))
        .groupBy(*VEHICLE_KEY)
        .agg(*totals("premium"))
    )
    # Each policy has one in-force version, so count(*) gives the distinct policies per postal code.
    postal_code_totals = (
        vehicle_postal_codes.join(vehicle_premiums, VEHICLE_KEY)
        .groupBy("policy_ref", "postal_code")
        .agg(F.expr("count(*) AS vehicles"), *totals("premium"))
        .join(in_force_versions, "policy_ref")
        .groupBy(policy_state(), "postal_code")
        .agg(
            F.expr("sum(vehicles) AS vehicles"),
            F.expr("count(*) AS policies"),
            *totals("premium"),
        )
    )
    # Window partitions stay small: one row per five-character postal code, regardless of a state's vehicle count.
    state_window = Window.partitionBy("policy_state")
    return postal_code_totals.select(
        "policy_state",
        F.row_number()
        .over(state_window.orderBy(F.desc("premium"), "postal_code"))
        .alias("rank"),
        "postal_code",
        "vehicles",
        "policies",
        "premium",
        (F.col("premium").cast("double") / F.sum("premium").over(state_window)).alias(
            "state_share"
        ),
    ).where(F.col("rank") <= top)
