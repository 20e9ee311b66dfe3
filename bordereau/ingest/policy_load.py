"""Load home policies into sixty tables per container (``versions`` holds history, ``policy`` the current state)."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import run_concurrently, ensure_min_parallelism
from bordereau.ingest.deliveries import read_deliveries
from bordereau.ingest.layout import Layout
from bordereau.ingest.loader import (
    load_documents,
    load_new_deliveries,
    register_loaded_views,
    read_loaded,
    add_child_counts,
)
from bordereau.ingest.policy_layout import POLICY_LAYOUT, POLICY_LAYOUT_WITH_SCHEDULES
from bordereau.operators.joins import union_by_name
from bordereau.sources.landing import read_landing_folder
from bordereau.sources.paths import SharedPath
from bordereau.sources.scratch import new_scratch_path
from bordereau.sources.tables import read_table

DEFAULT_CONTAINER = "versions"
CURRENT_CONTAINER = "policy"


def ingest_policy_documents(
    spark: SparkSession,
    source: str,
    container: str | None = None,
    target: str | None = None,
    load_cuts: Sequence[date] = (date(2025, 1, 1),),
    with_schedules: bool = False,
) -> DataFrame:
    """Shred landed home policies into sixty keyed tables per container and upsert them incrementally.

    Processes deliveries that are new since the last load into ``target``, for one ``container`` or all by default,
    and starts a new batch at each date in ``load_cuts``. ``with_schedules`` adds three tables for a property's
    additional parties, scheduled items and golf cart coverages. Returns the stored policies with their row counts.
    """
    layout = POLICY_LAYOUT_WITH_SCHEDULES if with_schedules else POLICY_LAYOUT
    target = target or new_scratch_path(spark, "policy_tables")
    deliveries_df = read_table(spark, source, "policy_documents")
    containers = load_containers(
        deliveries_df, layout, target, load_cuts, container
    ) or [DEFAULT_CONTAINER]
    return union_by_name(
        *run_concurrently(
            spark,
            [partial(stored_policies, spark, target, name) for name in containers],
        )
    )


def load_containers(
    deliveries_df: DataFrame,
    layout: Layout,
    target: str,
    load_cuts: Sequence[date] = (),
    container: str | None = None,
) -> list[str]:
    """Load new deliveries into per-container tables, limited to ``container`` if given. Returns the container names."""
    containers = (
        [container]
        if container
        else [
            name for (name,) in deliveries_df.select("container").distinct().collect()
        ]
    )

    def load_container(name: str) -> None:
        load_new_deliveries(
            deliveries_df.where(F.col("container") == name),
            layout,
            container_path(target, name),
            load_cuts,
        )

    run_concurrently(
        deliveries_df.sparkSession,
        [partial(load_container, name) for name in containers],
    )
    return containers


def ingest_policy_files(
    spark: SparkSession,
    source: str,
    container: str = DEFAULT_CONTAINER,
    target: str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Upsert the landing files in the folder ``source`` into the sixty policy tables of one container."""
    target = target or new_scratch_path(spark, "policy_tables")
    deliveries_df = ensure_min_parallelism(
        read_landing_folder(spark, source, json_lines)
    )
    load_documents(deliveries_df, POLICY_LAYOUT, container_path(target, container))
    return stored_policies(spark, target, container)


def register_home_views(
    spark: SparkSession,
    source: str,
    tables_path: str | None,
    container: str,
    *table_names: str,
) -> dict[str, str]:
    """Register a container's tables as ``home_<container>_<name>`` views, and return the view names by table name.

    ``tables_path`` is the target of ``ingest_policy_documents``. If it is not set, only the requested tables are first
    loaded from the deliveries in ``source`` into a scratch folder.
    """
    folder = container_path(
        tables_path or new_scratch_path(spark, "policy_tables"), container
    )
    if not tables_path:
        deliveries_df = read_deliveries(spark, source).where(
            F.col("container") == container
        )
        load_documents(deliveries_df, replace(POLICY_LAYOUT, only=table_names), folder)
    elif not SharedPath(spark, folder).exists():
        raise FileNotFoundError(f"nothing was loaded into {folder}")
    return register_loaded_views(
        spark, POLICY_LAYOUT, folder, f"home_{container}", *table_names
    )


def container_path(target: str, container: str) -> str:
    """Return the path of a container's tables. The name comes from the data, so it is escaped to prevent path traversal."""
    return f"{target}/container-{quote(container, safe='')}"


def list_containers(spark: SparkSession, target: str) -> list[str]:
    return [
        unquote(name.removeprefix("container-"))
        for name in SharedPath(spark, target).names("container-*")
    ]


def stored_policies(spark: SparkSession, target: str, container: str) -> DataFrame:
    """Return one row per stored document, with its term premium and the row counts of its main child tables."""
    read_policy_table = partial(
        read_loaded, spark, POLICY_LAYOUT, container_path(target, container)
    )
    policies_df = (
        read_policy_table("Policy")
        .selectExpr(
            "Policy_ref AS policy_ref",
            "PolicyNumber AS policy_number",
            "PolicyStatus AS policy_status",
            "EffectiveDate AS effective_date",
        )
        .join(
            read_policy_table("TotalPremium").selectExpr(
                "Policy_ref", "AnnualPremium AS annual_premium"
            ),
            "policy_ref",
            "left",
        )
    )
    return add_child_counts(
        policies_df,
        fee_rows=read_policy_table("FeesAndTaxes"),
        status_rows=read_policy_table("PolicyStatusHistory"),
        installment_rows=read_policy_table("Payplan_Installments"),
        property_rows=read_policy_table("Risks_Properties"),
    ).select(F.lit(container).alias("container"), "*")
