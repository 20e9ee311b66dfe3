"""Coverage changes made by each policy transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.money import total
from bordereau.functions.policy_fields import IS_COMMITTED
from bordereau.operators.key_filter import KeyFilter
from bordereau.operators.ordering import sequence_rows
from bordereau.policies.book import BOOK_TABLES, BookPart, PolicyBook, write_policy_book
from bordereau.policies.history import TRANSACTION_ORDER
from bordereau.sources.scratch import new_scratch_path
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_named_table, read_tables

_UNIT_KEY = ["policy_ref", "unit_id"]
_CHANGE_TYPE_SQL = """
    CASE WHEN old IS NULL THEN 'vehicle_added' WHEN new IS NULL THEN 'vehicle_removed'
         WHEN old[coverage] IS NULL THEN 'coverage_added' WHEN new[coverage] IS NULL THEN 'coverage_dropped'
         ELSE 'repriced' END
"""


def find_coverage_changes(
    book: PolicyBook, policy_numbers: DataFrame | None = None
) -> DataFrame:
    """Diff each committed version against the previous one, optionally only for the policies in ``policy_numbers``.

    Coverage lines are joined to their vehicles and versions within each bucket. The only large shuffle then groups
    each vehicle's before and after coverage maps, one row each, so a fleet is compared vehicle by vehicle.
    """
    versions = book.versions.where(f"{IS_COMMITTED} AND policy_number IS NOT NULL")
    if policy_numbers is not None:
        versions = KeyFilter(policy_numbers.select("policy_number")).matching(versions)
    ref_filter = (
        None if policy_numbers is None else KeyFilter(versions.select("policy_ref"))
    )
    comparisons = _build_version_comparisons(versions)

    def build_comparison_rows(part: BookPart) -> DataFrame:
        dfs = (
            ref_filter.candidates(df) if ref_filter else df
            for df in (part.vehicles, part.lines)
        )
        return part.with_versions(_build_coverage_maps(*dfs), comparisons).selectExpr(
            "inline(sides)", "unit_id", "cover"
        )

    return (
        book.combine(build_comparison_rows)
        .groupBy("step", "unit_id")
        .agg(
            F.expr("any_value(cover) FILTER (WHERE NOT is_later) AS old"),
            F.expr("any_value(cover) FILTER (WHERE is_later) AS new"),
        )
        .selectExpr(
            "*",
            "explode(array_union(nvl(map_keys(old), array()), nvl(map_keys(new), array()))) AS coverage",
        )
        .where("old[coverage] IS DISTINCT FROM new[coverage]")
        .selectExpr(
            "step.*",
            "unit_id",
            "coverage",
            f"{_CHANGE_TYPE_SQL} AS change_kind",
            "old[coverage] AS old_premium",
            "new[coverage] AS new_premium",
        )
    )


def _build_version_comparisons(versions: DataFrame) -> DataFrame:
    """Return each version's ``sides``: it is the "after" of its own transaction and the "before" of the next one."""
    txns = versions.selectExpr(
        "policy_number",
        *TRANSACTION_ORDER,
        "(policy_ref, txn_type, txn_effective_date) AS txn",
    )
    sequenced = sequence_rows(
        txns, ["policy_number"], TRANSACTION_ORDER, ahead=["txn"], behind=["policy_ref"]
    )

    def build_side_sql(txn_col: str, previous_ref_col: str, is_later: bool) -> str:
        step_sql = f"""policy_number, {txn_col}.policy_ref AS policy_ref, {previous_ref_col} AS previous_ref,
                   {txn_col}.txn_type AS txn_type, {txn_col}.txn_effective_date AS txn_effective_date"""
        return f"(({step_sql}) AS step, {is_later} AS is_later)"

    sides_sql = f"array({build_side_sql('txn', 'previous_policy_ref', True)}, {build_side_sql('next_txn', 'policy_ref', False)})"
    is_complete = (
        "side.step.policy_ref IS NOT NULL AND side.step.previous_ref IS NOT NULL"
    )
    return sequenced.selectExpr(
        "policy_ref", f"filter({sides_sql}, side -> {is_complete}) AS sides"
    ).where("size(sides) > 0")


def _build_coverage_maps(vehicles: DataFrame, coverages: DataFrame) -> DataFrame:
    """Build ``cover``, a map of coverage name to term premium, for each version and non-deleted vehicle."""
    return (
        coverages.where("name IS NOT NULL")
        .groupBy(*_UNIT_KEY, "name")
        .agg(total("annual_premium").alias("premium"))
        .groupBy(*_UNIT_KEY)
        .agg(F.expr("map_from_entries(collect_list(struct(name, premium))) AS cover"))
        .join(
            vehicles.where("is_deleted = '0'").select(*_UNIT_KEY).distinct(), _UNIT_KEY
        )
    )


def coverage_change_log(
    spark: SparkSession,
    source: str,
    book: str | None = None,
    policies: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write a log of the vehicles and coverages that each transaction added, dropped or repriced.

    ``book`` is the target folder of ``store_policy_book``. If omitted, the three tables in ``source`` are first written
    to a scratch folder and registered in the catalog. ``policies`` restricts the log to the policies listed in a table
    of any size, given as a path or ``catalog:<name>``. That table must have a ``policy_number`` column.
    """
    if not book:
        book = new_scratch_path(spark, "policy_book")
        write_policy_book(*read_tables(spark, source, *BOOK_TABLES), book)
    log_table = get_output_table(spark, target, "coverage_change_log")
    log_table.replace(
        find_coverage_changes(
            PolicyBook(spark, book),
            read_named_table(spark, policies) if policies else None,
        )
    )
    return log_table.read()
