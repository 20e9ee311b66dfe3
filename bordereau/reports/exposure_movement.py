"""Catastrophe exposure roll-forward from the last listing sent to reinsurers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF, QUARTER_END
from bordereau.functions.money import MONEY, total, totals
from bordereau.functions.policy_fields import IS_CANCELLATION
from bordereau.operators.joins import union_by_name
from bordereau.operators.ordering import get_latest_records
from bordereau.policies.history import EFFECTIVE_DATE_ORDER, filter_dated_versions
from bordereau.reports.exposure import (
    IS_COVERED_VEHICLE,
    HAS_ISSUED_NUMBER,
    VEHICLE_KEY,
    get_physical_damage_lines,
)
from bordereau.sources.scratch import materialize_sized
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_named_table, read_tables

OPENING_TABLE = "cat_exposure_opening"

_MOVEMENT_TYPE_EXPR = """
    CASE WHEN opening_vehicles = 0 THEN 'added'
         WHEN ended_as IS NOT NULL THEN ended_as
         WHEN closing_vehicles = 0 THEN 'cover_removed'
         WHEN closing_vehicles != opening_vehicles OR closing_premium != opening_premium THEN 'changed'
         ELSE 'unchanged' END AS movement
"""


def aggregate_exposure_by_version(vehicles: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the covered ``vehicles`` with physical damage premium and sum that ``premium`` per policy version.

    Versions with no such vehicles are omitted.
    """
    return (
        get_physical_damage_lines(lines.where("premium != 0"))
        .groupBy(*VEHICLE_KEY)
        .agg(*totals("premium"))
        .join(
            vehicles.where(IS_COVERED_VEHICLE).select(*VEHICLE_KEY).distinct(),
            VEHICLE_KEY,
        )
        .groupBy("policy_ref")
        .agg(F.expr("count(*) AS vehicles"), *totals("premium"))
    )


def get_exposure_as_of(
    versions: DataFrame, version_exposure: DataFrame, as_of: date
) -> DataFrame:
    """Return each policy's exposure, if any, from the version in effect on ``as_of``.

    Cancelled and expired policies have ``ended_as`` set and null ``vehicles`` and ``premium``.
    """
    effective_versions = filter_dated_versions(versions).where(
        f"{HAS_ISSUED_NUMBER} AND txn_effective_date <= DATE'{as_of}'"
    )
    ended_as_expr = f"if({IS_CANCELLATION}, 'cancelled', if(expiration_date > DATE'{as_of}', NULL, 'expired')) AS ended_as"
    version_statuses = effective_versions.selectExpr(
        "policy_number", *EFFECTIVE_DATE_ORDER, ended_as_expr
    )
    return (
        get_latest_records(version_statuses, ["policy_number"], EFFECTIVE_DATE_ORDER)
        .join(version_exposure, "policy_ref", "left")
        .withColumns(
            {
                name: F.when(F.isnull("ended_as"), F.col(name))
                for name in ("vehicles", "premium")
            }
        )
        .select("policy_number", "ended_as", "vehicles", "premium")
    )


def roll_forward_exposure(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Classify the movement of each policy with vehicles in the ``opening`` listing or the ``closing`` exposure."""
    combined_exposure = union_by_name(
        opening.selectExpr(
            "policy_number",
            "vehicles AS opening_vehicles",
            "premium AS opening_premium",
        ),
        closing,
    )
    aggregates = {
        "opening_vehicles": F.expr("coalesce(sum(opening_vehicles), 0)"),
        "opening_premium": total("opening_premium"),
        "closing_vehicles": F.expr("coalesce(sum(vehicles), 0)"),
        "closing_premium": total("premium"),
    }
    premium_change_expr = (
        f"CAST(closing_premium - opening_premium AS {MONEY}) AS premium_change"
    )
    return (
        combined_exposure.groupBy("policy_number")
        .agg(
            F.expr("max(ended_as) AS ended_as"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .where("opening_vehicles > 0 OR closing_vehicles > 0")
        .selectExpr(
            "policy_number", _MOVEMENT_TYPE_EXPR, *aggregates, premium_change_expr
        )
    )


def cat_exposure_movement(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    listing: str | None = None,
    opening_date: date = QUARTER_END,
    target: str | None = None,
) -> DataFrame:
    """Report each policy's catastrophe exposure movement since a listing, such as added, changed or cancelled.

    ``listing`` is the path or ``catalog:<name>`` of a table with ``policy_number``, ``vehicles`` and ``premium``.
    If omitted, the listing as of ``opening_date`` is built and written first.
    """
    versions, vehicles, lines = read_tables(
        spark, source, "policy_versions", "vehicles", "vehicle_coverages"
    )
    version_exposure = aggregate_exposure_by_version(vehicles, lines)
    if listing:
        opening = read_named_table(spark, listing)
    else:
        version_exposure = materialize_sized(version_exposure)
        table = get_output_table(spark, target, OPENING_TABLE)
        table.replace(
            get_exposure_as_of(versions, version_exposure, opening_date)
            .where("vehicles > 0")
            .drop("ended_as")
        )
        opening = table.read()
    return roll_forward_exposure(
        opening, get_exposure_as_of(versions, version_exposure, as_of)
    )
