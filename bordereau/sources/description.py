"""Schema, partitioning and bucketing metadata, persisted with each table so that later jobs use the same layout."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bordereau.functions.text import quoted

_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_LAYOUT_KEY = b"bordereau.layout"


class Partitioning(NamedTuple):
    """A Hive-style ``name=value`` partition spec. ``value`` is a numeric or date SQL expression over ``columns``.

    ``name`` is either the single source column or a derived column that is not in the table schema. ``buckets`` is set
    only for hash partitioning.
    """

    name: str
    value: str
    columns: tuple[str, ...] = ()
    buckets: int | None = None

    @property
    def is_column(self) -> bool:
        return self.columns == (self.name,)

    def folder(self, value: object) -> str:
        return f"{self.name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def by_column(column: str) -> Partitioning:
    """Partition by the values of ``column``, so that filters on it benefit from partition pruning."""
    return Partitioning(column, quoted(column), (column,))


def by_month(date_column: str) -> Partitioning:
    return Partitioning(
        f"month_of_{date_column}",
        f"trunc(to_date({quoted(date_column)}), 'month')",
        (date_column,),
    )


def partition_by_key_hash(keys: Sequence[str], num_buckets: int) -> Partitioning:
    """Hash-partition on the first of ``keys``, so that rows with the same value are co-located in one partition.

    Rows with a null first key need no co-location, and are distributed by the remaining keys.
    """
    first_key = quoted(keys[0])
    all_keys = ", ".join(map(quoted, keys))
    bucket_expr = f"int(pmod(if({first_key} IS NULL, xxhash64({all_keys}), xxhash64({first_key})), {num_buckets}))"
    return Partitioning(
        f"bucket_of_{num_buckets}", bucket_expr, tuple(keys), num_buckets
    )


class BucketSpec(NamedTuple):
    """Native Spark bucketing: rows are assigned to files by a hash of ``column`` and sorted by ``order``.

    Identically bucketed tables that are read through a catalog can be joined on that column without a shuffle.
    """

    column: str
    count: int
    order: tuple[str, ...]


@dataclass(frozen=True)
class TableMetadata:
    """Schema and layout of a stored table.

    ``totals`` holds the last write's control totals as strings. ``notes`` holds job-specific metadata that persists
    across writes.
    """

    schema: StructType
    by: Partitioning | None = None
    clusters: BucketSpec | None = None
    totals: Mapping[str, str | None] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def of_footer(cls, parquet_bytes: bytes) -> TableMetadata:
        metadata = pq.read_schema(pa.BufferReader(parquet_bytes)).metadata
        partitioning, bucket_spec, totals, notes = json.loads(
            metadata.get(_LAYOUT_KEY, "[null, null, {}, {}]")
        )
        schema = StructType.fromJson(json.loads(metadata[_SPARK_SCHEMA_KEY]))
        return cls(
            schema,
            _deserialize_spec(Partitioning, partitioning),
            _deserialize_spec(BucketSpec, bucket_spec),
            totals,
            notes,
        )

    def with_totals(self, totals: Mapping[str, object]) -> TableMetadata:
        return replace(
            self,
            totals={
                name: None if value is None else str(value)
                for name, value in totals.items()
            },
        )

    def to_footer(self) -> bytes:
        """Serialise the metadata as a zero-row Parquet file, from which any Parquet reader can load the schema."""
        layout_json = json.dumps([self.by, self.clusters, self.totals, self.notes])
        metadata = {_SPARK_SCHEMA_KEY: self.schema.json(), _LAYOUT_KEY: layout_json}
        buffer = pa.BufferOutputStream()
        pq.ParquetWriter(
            buffer, to_arrow_schema(self.schema).with_metadata(metadata)
        ).close()
        return buffer.getvalue().to_pybytes()


def _deserialize_spec(spec_class: type, values: list | None):
    return values and spec_class(
        *(tuple(value) if isinstance(value, list) else value for value in values)
    )
