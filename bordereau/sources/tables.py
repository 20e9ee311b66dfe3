"""Readers for the input tables.

A job's ``source`` is a directory containing ``<table>.parquet`` for each table, the ``target`` directory of another
job, or ``catalog:<database>`` for tables of any format, including JDBC, that are registered in a Spark catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bordereau.sources.paths import SharedPath
from bordereau.sources.schemas import SCHEMAS
from bordereau.sources.store import StoredTable

CATALOG_PREFIX = "catalog:"
MAX_BROADCAST_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table by name: either an input table, conformed to its declared schema, or any table stored by a job."""
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    elif stored_table := _stored(spark, source, name):
        df = stored_table.read()
    else:
        reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
        return reader.parquet(get_table_path(source, name))
    return df.to(StructType.fromDDL(SCHEMAS[name])) if name in SCHEMAS else df


def read_named_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table given as ``catalog:<name>``, or as the path of a stored table, Parquet file or Parquet directory."""
    if name.startswith(CATALOG_PREFIX):
        return spark.table(name.removeprefix(CATALOG_PREFIX))
    stored_table = StoredTable(spark, name)
    return stored_table.read() if stored_table.exists() else spark.read.parquet(name)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, name) for name in names]


def read_codes(spark: SparkSession, source: str) -> DataFrame:
    """Read the code lists, with a broadcast hint if their files are small; otherwise Spark picks the join strategy."""
    codes_df = read_table(spark, source, "code_lists")
    if source.startswith(CATALOG_PREFIX):
        return codes_df
    table_or_path = _stored(spark, source, "code_lists") or SharedPath(
        spark, get_table_path(source, "code_lists")
    )
    return (
        F.broadcast(codes_df)
        if table_or_path.size() <= MAX_BROADCAST_BYTES
        else codes_df
    )


def get_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _stored(spark: SparkSession, folder: str, name: str) -> StoredTable | None:
    if SharedPath(spark, get_table_path(folder, name)).exists():
        return None
    table = StoredTable(spark, f"{folder.rstrip('/')}/{name}")
    return table if table.exists() else None
