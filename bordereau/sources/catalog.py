"""Register tables and reports as views or catalog tables so they can be queried from SQL."""

import re
from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from bordereau.functions.text import quoted
from bordereau.sources.paths import SharedPath
from bordereau.sources.store import DATABASE_FILE, stored_tables
from bordereau.sources.tables import read_table


def publish_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view_name`` and return the view."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def register_stored_views(
    spark: SparkSession, target: str, prefix: str = ""
) -> list[str]:
    """Register every table stored in ``target`` as a temporary view named ``<prefix><name>``.

    Returns the view names. Call again to refresh the views after a table changes.
    """
    tables_by_view = {
        prefix + name: table for name, table in stored_tables(spark, target).items()
    }
    for view_name, table in tables_by_view.items():
        publish_view(table.read(), quoted(view_name))
    return list(tables_by_view)


def publish_database(
    spark: SparkSession, target: str, database: str | None = None
) -> str:
    """Register every table stored in ``target`` in the catalog as ``<database>.<name>``, and return the database name.

    The database name is saved in the directory, so later writes to it update the catalog automatically, including for
    new tables. ``database`` defaults to the saved name, or else to one derived from the directory path. Catalog entries
    include partitioning and bucketing and are visible to all sessions; a session that has already read a table needs
    ``REFRESH TABLE`` after it changes. Without a persistent metastore, call this again in each new application.
    """
    target_dir = SharedPath(spark, target)
    database_file = target_dir / DATABASE_FILE
    saved_name = database_file.read_text() if database_file.exists() else None
    database_name = (
        database
        or saved_name
        or f"stored_{sha256(target_dir.qualified().encode()).hexdigest()[:12]}"
    )
    if saved_name not in (None, database_name):
        raise ValueError(f"{target} is published as {saved_name}")
    if not re.fullmatch(r"\w+", database_name, re.ASCII):
        raise ValueError(f"{database_name!r} cannot name a database")
    for table in stored_tables(spark, target).values():
        table.register(database_name)
    if not saved_name:
        database_file.write_text(database_name)
    return database_name


def publish_stored_tables(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Register the tables stored in the ``source`` directory in a catalog database, and list them."""
    if not stored_tables(spark, source):
        raise FileNotFoundError(f"no table is stored in {source}")
    catalog_tables = spark.sql(
        f"SHOW TABLES IN {quoted(publish_database(spark, source, database))}"
    )
    return catalog_tables.where("NOT isTemporary").selectExpr(
        "namespace AS database", "tableName AS table_name"
    )


def register_global_views(
    spark: SparkSession, source: str, table_names: Iterable[str]
) -> dict[str, str]:
    """Register input tables as global temporary views and return their qualified names.

    Every session in this application can query the views. No data is copied and the metastore is not modified.
    """
    database = spark.conf.get("spark.sql.globalTempDatabase")
    qualified_names = {}
    for name in table_names:
        read_table(spark, source, name).createOrReplaceGlobalTempView(name)
        qualified_names[name] = f"{database}.{name}"
    return qualified_names
