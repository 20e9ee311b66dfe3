"""Catalog registration for stored tables. The tables are external, so altering or dropping one never touches files."""

from zlib import crc32

from pyspark.sql import DataFrame

from bordereau.functions.text import quoted, sql_string
from bordereau.sources.description import TableMetadata
from bordereau.sources.paths import SharedPath

_DEFINITION_PROPERTY = "bordereau.definition"


def register_table(
    database: str, name: str, folder: SharedPath, df: DataFrame, layout: TableMetadata
) -> None:
    """Create or update a catalog table with the schema of ``df`` and the partitioning and bucketing of ``layout``.

    A catalog table that was not created by this function is never replaced.
    """
    spark = df.sparkSession
    qualified_name = f"{quoted(database)}.{quoted(name)}"
    ddl = _build_table_ddl(folder, df, layout)
    checksum = str(crc32(ddl.encode()))
    existing_checksum = None
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_string(folder.parent.qualified())}"
    )
    if spark.catalog.tableExists(qualified_name):
        existing_checksum = dict(
            spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        ).get(_DEFINITION_PROPERTY)
        if existing_checksum is None:
            raise ValueError(
                f"the name {qualified_name} belongs to a table that is not a stored one"
            )
        spark.sql(
            f"REFRESH TABLE {qualified_name}"
            if existing_checksum == checksum
            else f"DROP TABLE {qualified_name}"
        )
    if existing_checksum != checksum:
        spark.sql(
            f"CREATE TABLE {qualified_name} {ddl} TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{checksum}')"
        )
    if layout.by:
        spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")


def _build_table_ddl(folder: SharedPath, df: DataFrame, layout: TableMetadata) -> str:
    partitioning = layout.by
    bucket_spec = layout.clusters
    clauses = ["USING parquet"]
    if partitioning:
        clauses.append(f"PARTITIONED BY ({quoted(partitioning.name)})")
        df = (
            df
            if partitioning.is_column
            else df.selectExpr(
                "*", f"{partitioning.value} AS {quoted(partitioning.name)}"
            )
        )
    if bucket_spec:
        sort_cols = ", ".join(map(quoted, bucket_spec.order))
        clauses.append(
            f"CLUSTERED BY ({quoted(bucket_spec.column)}) SORTED BY ({sort_cols}) INTO {bucket_spec.count} BUCKETS"
        )
    return f"({df.schema.toNullable().toDDL()}) {' '.join(clauses)} LOCATION {sql_string(folder.qualified())}"
