"""Incremental refresh of per-policy premium and loss subtotals for the open months.

A companion table stores one digest per policy, computed from the versions and claim movements behind its subtotals.
Change detection reads only the IDs and dates of the rows visible to the run, and policies whose digest differs are
recomputed. This also catches late-arriving and deleted rows. A new month or a changed code list invalidates every digest.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.accounting.figures import build_coverage_figures, compute_measures
from bordereau.defaults import AS_OF
from bordereau.functions.money import totals
from bordereau.functions.policy_numbers import policy_state
from bordereau.operators.joins import union_by_name
from bordereau.operators.key_filter import KeyFilter
from bordereau.operators.merge import replace_groups
from bordereau.operators.periods import (
    Period,
    month_start,
    period_ends,
    span,
    trailing_months,
)
from bordereau.sources.scratch import new_scratch_path, staged
from bordereau.sources.store import StoredTable, get_output_table
from bordereau.sources.tables import read_codes, read_tables

logger = logging.getLogger(__name__)

SUBTOTALS_TABLE = "policy_experience"
DIGESTS_TABLE = "policy_experience_digests"
MEASURES = "grosswritten netwritten commission earned_prem unearned_prem inforce_prem incurred paid".split()

_REQUIRED_CODE_LISTS = ("RATE_GROUP", "FINANCIAL_TYPE", "COMPANY", "COVERAGE")


def refresh_policy_experience(
    spark: SparkSession,
    source: str,
    run_day: date,
    target: str,
    open_months: int = 2,
    watch_lines: bool = False,
) -> int:
    """Refresh the subtotals in ``target`` as of ``run_day`` and return the number of recomputed policies.

    The run includes versions last updated and claim movements booked through ``run_day``; coverage lines are treated
    as part of their version. Subtotals are replaced atomically before the digests, so an interrupted run leaves a
    usable table and the next run completes the work. The refresh is idempotent, even if repeated after a later run.

    With ``watch_lines``, coverage lines that are updated, duplicated or deleted under an unchanged version are also
    detected, at the cost of a full scan of the lines. Toggling it recomputes all policies that have lines once.
    """
    versions, lines, claims = read_tables(
        spark, source, "policy_versions", "vehicle_coverages", "claim_ledger"
    )
    versions = versions.where(
        f"policy_number IS NOT NULL AND last_updated_on < DATE'{run_day + timedelta(days=1)}'"
    )
    claims = claims.where(f"policy_number IS NOT NULL AND acc_date <= DATE'{run_day}'")
    codes = read_codes(spark, source)
    months = trailing_months(run_day, open_months)
    subtotals, digests = (
        get_output_table(spark, target, name)
        for name in (SUBTOTALS_TABLE, DIGESTS_TABLE)
    )
    last_run = _get_last_run_date(digests)
    if last_run and last_run > run_day:
        return 0

    hashes = _compute_row_hashes(versions, claims, lines if watch_lines else None)
    with staged(
        _find_changed_digests(hashes, digests, _compute_config_digest(codes, months))
    ) as changed_digests:
        changed_count = changed_digests.count()
        changed_keys = changed_digests.select("policy_number")
        if subtotals.exists() and not changed_count:
            return 0
        if last_run:
            policy_filter = KeyFilter(changed_keys)
            versions, claims = policy_filter.matching(
                versions
            ), policy_filter.candidates(claims)
            lines = KeyFilter(versions.select("policy_ref")).candidates(lines)
        refreshed_on = F.lit(run_day).alias("refreshed_on")
        with staged(
            build_coverage_figures(versions, lines, months, period_ends(months))
        ) as figures:
            with staged(
                _compute_subtotals(figures, claims, codes, months).select(
                    "*", refreshed_on
                )
            ) as new_subtotals:
                replace_groups(subtotals, changed_keys, new_subtotals)
        replace_groups(
            digests,
            changed_keys,
            changed_digests.where("digest IS NOT NULL").select("*", refreshed_on),
        )
    logger.info("recomputed %d policies as of %s", changed_count, run_day)
    return changed_count


def policy_experience_upkeep(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    first_run: date = month_start(AS_OF),
    open_months: int = 2,
    target: str | None = None,
    watch_lines: bool = False,
) -> DataFrame:
    """Maintain per-policy subtotals for the experience report's open months, recomputing only changed policies.

    If ``target`` has no subtotals yet, an initial load first computes them for all policies as of ``first_run``.
    Use ``watch_lines`` for sources that update coverage lines in place without updating the policy version.
    Returns the stored subtotals by month, policy and coverage, with the date of the run that wrote each row.
    """
    target = target or new_scratch_path(spark, SUBTOTALS_TABLE)
    if (
        first_run < as_of
        and not get_output_table(spark, target, DIGESTS_TABLE).exists()
    ):
        refresh_policy_experience(
            spark, source, first_run, target, open_months, watch_lines
        )
    refresh_policy_experience(spark, source, as_of, target, open_months, watch_lines)
    return get_output_table(spark, target, SUBTOTALS_TABLE).read()


def aggregate_experience_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll up subtotals by month, policy state and coverage without reading history. Commission is rounded per policy."""
    return subtotals.groupBy("period_start", policy_state(), "coverage").agg(
        *totals(*MEASURES)
    )


def _compute_subtotals(
    figures: DataFrame, claims: DataFrame, codes: DataFrame, months: Sequence[Period]
) -> DataFrame:
    """Sum the measures by month, policy and coverage.

    Claim movements require matching premium activity, so those for policies missing from ``figures`` are excluded.
    """
    measures = union_by_name(
        *compute_measures(
            figures, claims, codes, months, period_ends(months), per_policy=True
        )
    )
    month = F.add_months("period_end", -1).alias("period_start")
    return measures.groupBy(month, "policy_number", "coverage").agg(*totals(*MEASURES))


def _get_last_run_date(digests: StoredTable) -> date | None:
    return (
        digests.read().agg(F.max("refreshed_on")).first()[0]
        if digests.exists()
        else None
    )


def _compute_config_digest(codes: DataFrame, months: Sequence[Period]) -> int:
    """Hash the inputs shared by all subtotals: the required code lists and the date range of the open months."""
    codes_hash_sql = (
        "coalesce(bit_xor(xxhash64(code_type, code, maps_to, is_valid)), 0)"
    )
    digest = F.xxhash64(F.expr(codes_hash_sql), *map(F.lit, span(months)))
    return (
        codes.where(F.col("code_type").isin(*_REQUIRED_CODE_LISTS))
        .agg(digest)
        .first()[0]
    )


def _compute_row_hashes(
    versions: DataFrame, claims: DataFrame, lines: DataFrame | None
) -> DataFrame:
    """Hash each version, each claim movement and, if given, each version's combined ``lines``, keyed by ``policy_number``."""
    hashes = [
        versions.selectExpr(
            "policy_number", "xxhash64(policy_ref, last_updated_on) AS row"
        ),
        claims.selectExpr("policy_number", "xxhash64(movement_id, acc_date) AS row"),
    ]
    if lines is not None:
        # Sum the hashes because duplicate lines would cancel out under XOR. Hash the JSON so column position matters.
        line_hash = F.xxhash64(F.to_json(F.struct(*lines.columns))).cast(
            "decimal(19,0)"
        )
        line_checksums = lines.groupBy("policy_ref").agg(
            F.sum(line_hash).alias("lines")
        )
        hashes.append(
            versions.join(line_checksums, "policy_ref").selectExpr(
                "policy_number", "xxhash64(lines) AS row"
            )
        )
    return union_by_name(*hashes)


def _find_changed_digests(
    hashes: DataFrame, digests: StoredTable, config_digest: int
) -> DataFrame:
    """Return the policies whose ``digest`` differs from the stored one. It is null if a policy has no source rows left."""
    dfs = [
        hashes.selectExpr("*", "bigint(NULL) AS stored"),
        *(
            [digests.read().selectExpr("policy_number", "digest AS stored")]
            if digests.exists()
            else []
        ),
    ]
    return (
        union_by_name(*dfs)
        .groupBy("policy_number")
        .agg(
            F.bit_xor("row").bitwiseXOR(F.lit(config_digest)).alias("digest"),
            F.expr("max(stored) AS stored"),
        )
        .where("digest IS DISTINCT FROM stored")
        .drop("stored")
    )
