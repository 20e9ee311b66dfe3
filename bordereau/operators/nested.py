"""Convert between nested records and flat rows."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from bordereau.functions.json_values import json_text
from bordereau.functions.text import quoted
from bordereau.operators.schema import align_types, to_struct_type

Path = tuple[str, ...]


def leaves(schema: StructType, prefix: Path = ()) -> Iterator[tuple[Path, DataType]]:
    """Recursively yield the path and type of every non-struct field. Arrays are treated as leaves."""
    for field in schema:
        path = (*prefix, field.name)
        if isinstance(field.dataType, StructType):
            yield from leaves(field.dataType, path)
        else:
            yield path, field.dataType


def flatten_structs(rows: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten structs into one column per leaf field, named by joining its path with ``separator``."""
    return rows.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(separator.join(path))}"
            for path, _ in leaves(rows.schema)
        )
    )


def rebuild_structs(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Nest flat columns to match ``schema``.

    Each leaf field is resolved by its dotted path, then its underscored path, then its unqualified name,
    and is null if no column matches. The structs themselves are never null.
    """
    available_columns = {name.lower() for name in rows.columns}

    def build_column(path: Path, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            value = F.struct(
                *(
                    build_column((*path, field.name), field.dataType)
                    for field in data_type
                )
            )
        else:
            matches = [
                name
                for name in (".".join(path), "_".join(path), path[-1])
                if name.lower() in available_columns
            ]
            value = (F.col(quoted(matches[0])) if matches else F.lit(None)).cast(
                data_type
            )
        return value.alias(path[-1])

    return rows.select(
        *(
            build_column((field.name,), field.dataType)
            for field in to_struct_type(schema)
        )
    )


def explode_arrays(rows: DataFrame) -> DataFrame:
    """Explode every array-of-struct column into one row per combination of elements. An empty array yields null."""
    for field in rows.schema:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        ):
            rows = rows.withColumn(field.name, F.explode_outer(quoted(field.name)))
    return rows


def explode_with_ordinal(
    rows: DataFrame,
    array_col: Column | str,
    ordinal_col: str,
    element_col: str,
    *,
    keep_childless: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position in ``ordinal_col``.

    With ``keep_childless``, a null or empty array yields one row with a null ordinal and element.
    """
    explode = F.posexplode_outer if keep_childless else F.posexplode
    return rows.select(
        "*", explode(array_col).alias(ordinal_col, element_col)
    ).withColumn(ordinal_col, F.col(ordinal_col) + 1)


def extract_variant_fields(
    rows: DataFrame, **columns: str | tuple[str, str]
) -> DataFrame:
    """Extract variant fields into columns, each specified as a path (read as a string) or a ``(path, type)`` pair."""
    field_specs = {
        name: (spec, "string") if isinstance(spec, str) else spec
        for name, spec in columns.items()
    }
    extracted_df = rows.withColumns(
        {name: json_text(path) for name, (path, _) in field_specs.items()}
    )
    return align_types(
        extracted_df, {name: data_type for name, (_, data_type) in field_specs.items()}
    )
