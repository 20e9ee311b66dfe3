"""Standardized company, line of business and coverage codes for combining policy, fee and claim figures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import HOUSE_COMPANY, HOUSE_LINE
from bordereau.operators.codes import decode
from bordereau.operators.joins import union_by_name
from bordereau.sources.tables import read_codes, read_tables

REPORT_GRAIN = ("company", "lob", "policy_state", "coverage")

# Mappings from policy and claims system codes to report codes, where they differ.
COVERAGE_ALIASES = {"UMBI": "UMB", "UMPD": "UMP"}
FEE_ALIASES = {"TRAVELCLUB": "ADD"}
LINE_ALIASES = {"PPA": "PA"}


def apply_aliases(code_col: str, aliases: dict[str, str]) -> Column:
    """Map the values of ``code_col`` to their aliases, leaving other values unchanged."""
    when_clauses = " ".join(
        f"WHEN '{old}' THEN '{new}'" for old, new in aliases.items()
    )
    return F.expr(f"CASE {code_col} {when_clauses} ELSE {code_col} END")


def report_coverage(code_col: str = "name") -> Column:
    return apply_aliases(code_col, COVERAGE_ALIASES).alias("coverage")


def add_house_company_and_lob(df: DataFrame) -> DataFrame:
    """Add the company and line of business under which policy and fee figures are reported."""
    return df.withColumns({"company": F.lit(HOUSE_COMPANY), "lob": F.lit(HOUSE_LINE)})


def add_claim_codes(
    claims: DataFrame, codes: DataFrame, how: str, digit_codes_stay: bool = True
) -> DataFrame:
    """Normalize ``lob`` and add ``coverage``: the statistical code, or the claim's source code for liability.

    If ``digit_codes_stay`` is false, single-digit statistical codes also fall back to the claim's source code.
    """
    uses_source_code = (
        "maps_to = 'LIA'" if digit_codes_stay else "maps_to RLIKE '^(LIA|[0-9])$'"
    )
    decoded = decode(
        claims,
        codes,
        "COVERAGE",
        "cov_code",
        how,
        coverage=f"if({uses_source_code}, code, maps_to)",
    )
    return decoded.withColumn("lob", apply_aliases("lob", LINE_ALIASES))


def add_report_labels(
    df: DataFrame, codes: DataFrame, fallback_desc: str | None = None
) -> DataFrame:
    """Add ``company_name``, ``policy_type`` and ``coverage_desc``, using ``fallback_desc`` for unknown coverages."""
    source_lob = apply_aliases(
        "lob", {alias: lob for lob, alias in LINE_ALIASES.items()}
    )
    df = decode(
        df.withColumn("_line", source_lob),
        codes,
        "LOB",
        "_line",
        _line_name="description",
    )
    df = decode(df, codes, "COMPANY", "company", company_name="description")
    df = decode(df, codes, "GROUP_COVERAGE", "coverage", _group_name="description")
    df = decode(df, codes, "COVERAGE", "coverage", _own_name="description")
    return df.selectExpr(
        "* EXCEPT (_line, _line_name, _group_name, _own_name)",
        "lob || ' - ' || _line_name AS policy_type",
        f"coalesce(_group_name, _own_name, {fallback_desc or 'NULL'}) AS coverage_desc",
    )


def harmonize_report_codes(spark: SparkSession, source: str) -> DataFrame:
    """List every policy, fee and claim code in use with its report code and labels, including unmapped codes."""
    lines, versions, claims = read_tables(
        spark, source, "vehicle_coverages", "policy_versions", "claim_ledger"
    )
    codes = read_codes(spark, source)
    row_count = F.expr("count(*) AS source_rows")
    policy_codes = (
        lines.groupBy(F.expr("name AS raw_code"))
        .agg(row_count)
        .withColumns(
            {"source": F.lit("policy"), "coverage": report_coverage("raw_code")}
        )
    )
    fee_codes = (
        versions.selectExpr("inline(fees)")
        .groupBy(F.expr("code AS raw_code"), "description")
        .agg(row_count)
        .withColumns(
            {"source": F.lit("fee"), "coverage": apply_aliases("raw_code", FEE_ALIASES)}
        )
    )
    claim_codes = add_claim_codes(
        claims.groupBy("company", "lob", "cov_code").agg(row_count), codes, "left"
    )
    group_keys = ("source", "company", "lob", "raw_code", "coverage")
    codes_in_use = (
        union_by_name(
            add_house_company_and_lob(union_by_name(policy_codes, fee_codes)),
            claim_codes.selectExpr("*", "'claim' AS source", "cov_code AS raw_code"),
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(source_rows) AS source_rows"),
            F.expr("min(description) AS fee_desc"),
        )
    )
    return add_report_labels(codes_in_use, codes, "fee_desc").select(
        *group_keys, "company_name", "policy_type", "coverage_desc", "source_rows"
    )
