"""Agency labels and the report of active policies by agency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF
from bordereau.functions.policy_numbers import split_at_first_digit
from bordereau.functions.text import (
    after_first_word,
    format_code_label,
    concat_null_safe,
    first_word,
    is_digits,
)
from bordereau.operators.codes import decode
from bordereau.operators.ordering import get_latest_records
from bordereau.policies.current import get_active_policy_numbers
from bordereau.sources.catalog import publish_view
from bordereau.sources.tables import read_codes, read_table

# The agency report also accepts policy numbers one character shorter than the current format.
_LISTED_NUMBER_LENGTH = 12


def with_agency_labels(policies: DataFrame, codes: DataFrame) -> DataFrame:
    """Add agency, agent and location labels, returning one row per input row and agency location.

    The master labels come from the agency code lists and fall back to the policy's own agency name and code.
    """
    policies_with_agency = decode(
        policies,
        codes,
        "AGENCY",
        "agency_code",
        _agency="code",
        _legal_name="description",
    )
    locations = codes.where("code_type = 'AGENCY_LOCATION'").selectExpr(
        "maps_to AS _agency", "code AS location_code", "description AS _city"
    )
    policy_agency_label = format_code_label("agency_name", "agency_code")
    labels = {
        "agency_label": policy_agency_label,
        "agent_label": format_code_label("agent_location", "agent_code"),
        "agency_key": concat_null_safe(
            "agency_code", F.lit("-"), "agency_name", F.lit("-"), "agent_location"
        ),
        "master_agency": F.nvl2(
            "_legal_name",
            format_code_label("_legal_name", "_agency"),
            policy_agency_label,
        ),
        "master_location": F.nvl2(
            "_city", format_code_label("_city", "location_code"), policy_agency_label
        ),
    }
    return (
        policies_with_agency.join(locations, "_agency", "left")
        .withColumns(labels)
        .drop("_agency", "_legal_name", "_city")
    )


def active_policies_by_agency(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish every active policy with its insured, parsed address, agency, agent and term premium."""
    current_policies = read_table(spark, source, "policy_current")
    term_columns = (
        "policy_status",
        "effective_date",
        "expiration_date",
        "txn_type",
        "annual_premium",
    )
    name_columns = ("first_name", "last_name")
    address_agency_columns = (
        "city",
        "state",
        "postal_code",
        "agency_code",
        "agency_name",
        "agent_code",
        "agent_location",
    )
    effective_policies = current_policies.where(
        f"length(rtrim(policy_number)) >= {_LISTED_NUMBER_LENGTH} AND effective_date <= DATE'{as_of}'"
    ).select(
        "policy_number",
        "policy_ref",
        "street",
        *term_columns,
        *name_columns,
        *address_agency_columns,
    )

    prefix, serial = split_at_first_digit("policy_number")
    has_building_number = F.expr("street RLIKE '^[0-9]'")
    street_name = (
        F.when(is_digits(F.trim("street")), None)
        .when(
            has_building_number & F.col("street").contains(" "),
            after_first_word("street"),
        )
        .otherwise(F.col("street"))
    )
    report = (
        get_latest_records(
            effective_policies, ["policy_number"], ["effective_date", "policy_ref"]
        )
        .join(
            get_active_policy_numbers(current_policies, read_codes(spark, source)),
            "policy_number",
        )
        .select(
            "policy_number",
            "policy_ref",
            prefix.alias("prefix"),
            serial.alias("serial"),
            *term_columns,
            *name_columns,
            F.when(has_building_number, first_word("street")).alias("building_number"),
            street_name.alias("street_name"),
            *address_agency_columns,
        )
    )
    return publish_view(report, "active_policies_by_agency")
