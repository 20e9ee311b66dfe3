"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from bordereau.sources.schemas import SCHEMAS


@cache
def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def coerce_to_type(value, data_type: DataType):
    """Convert a shorthand value (ISO string, plain number, partial dict) to match the given Spark data type."""
    if value is None:
        return None
    match data_type:
        case StructType():
            assert set(value) <= set(
                data_type.names
            ), f"unknown fields {set(value) - set(data_type.names)}"
            return {
                field.name: coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case ArrayType():
            return [coerce_to_type(element, data_type.elementType) for element in value]
        case DecimalType():
            return Decimal(str(value))
        case DateType():
            return date.fromisoformat(str(value))
        case TimestampNTZType():
            return datetime.fromisoformat(str(value))
    return value


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), schema_of(table))


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = schema_of(table)
    return pa.Table.from_pylist(
        [coerce_to_type(row, schema) for row in rows], to_arrow_schema(schema)
    )


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_code_rows(
    code_type: str, entries: dict[str, object], column: str = "description"
) -> list[dict]:
    return [
        {"code_type": code_type, "code": code, column: value}
        for code, value in entries.items()
    ]


def plain(value):
    """Normalize a result value to a compact, hashable form without floating-point noise."""
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or the given columns as rows normalized by ``plain``, sorted with nulls first."""
    rows = map(plain, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(source: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return the column names and rows normalized by ``plain``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], list(
            map(plain, cursor.fetchall())
        )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = Counter(actual)
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}; missing: {list(expected - actual)[:3]}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    return _sum_plan_metric(df, "shuffleRecordsWritten")


def count_scanned_partitions(df: DataFrame) -> int:
    return _sum_plan_metric(df, "numPartitions", "Scan")


def count_scanned_rows(df: DataFrame) -> int:
    return _sum_plan_metric(df, "numOutputRows", "Scan")


def _sum_plan_metric(df: DataFrame, metric: str, node_prefix: str = "") -> int:
    """Execute the query and sum a metric over the physical plan nodes whose names start with ``node_prefix``."""

    def walk_plan(node) -> Iterator:
        if node.nodeName() == "AdaptiveSparkPlan" or node.nodeName().endswith(
            "QueryStage"
        ):
            yield from walk_plan(
                node.executedPlan()
                if node.nodeName() == "AdaptiveSparkPlan"
                else node.plan()
            )
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))
        yield node

    fresh_df = df.select("*")
    fresh_df.collect()
    nodes = (
        node
        for node in walk_plan(fresh_df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(node_prefix)
    )
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.metrics().contains(metric)
    )
