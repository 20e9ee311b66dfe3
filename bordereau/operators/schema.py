"""Conform a batch to a table schema: align columns, coerce types and normalize nulls."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    StringType,
    StructType,
)

from bordereau.functions.coercion import coerce
from bordereau.functions.text import quoted


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, matched by name. Missing columns become typed nulls."""
    source_columns = {name.lower(): quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()}) {quoted(field.name)}"
            for field in to_struct_type(schema)
        )
    )


def align_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Coerce columns whose type differs from the one in ``types``. Values that cannot be converted become null."""
    target_types = {name.lower(): data_type for name, data_type in types.items()}
    coerced_columns = {}
    for field in df.schema:
        data_type = target_types.get(field.name.lower(), field.dataType.simpleString())
        if data_type == field.dataType.simpleString():
            continue
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            coerced_columns[field.name] = F.to_variant_object(
                quoted(field.name)
            ).try_cast(data_type)
        else:
            coerced_columns[field.name] = coerce(field.name, data_type)
    return df.withColumns(coerced_columns) if coerced_columns else df


def normalize_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN, infinities, the strings ``NaN`` and ``nan``, and empty arrays with null."""
    normalized_columns = {}
    for name in df.columns if columns is None else columns:
        column = quoted(name)
        match df.schema[name].dataType:
            case DoubleType() | FloatType():
                normalized_columns[name] = F.expr(
                    f"if(abs({column}) < double('inf'), {column}, NULL)"
                )
            case StringType():
                normalized_columns[name] = F.expr(
                    f"if({column} IN ('NaN', 'nan'), NULL, {column})"
                )
            case ArrayType():
                normalized_columns[name] = F.expr(
                    f"if(array_size({column}) > 0, {column}, NULL)"
                )
    return df.withColumns(normalized_columns)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain only nulls. An empty DataFrame keeps all of its columns."""
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({quoted(c)})" for c in df.columns)
    ).first()
    return df.drop(
        *(
            name
            for name, count in zip(df.columns, non_null_counts)
            if row_count and not count
        )
    )


def cast_void_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast void (``NullType``) columns to string, since Parquet cannot store them."""
    void_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NullType)
    ]
    return align_types(df, dict.fromkeys(void_columns, "string"))
