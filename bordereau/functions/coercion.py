"""Safe casts from untrusted strings to typed values. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bordereau.functions.text import quoted

# Pseudo data type that extracts the date prefix of an ISO date or timestamp.
LEADING_DATE = "leading_date"

_NUMBER_PATTERN = r"\A[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\z"
_INTEGER_PATTERN = r"\A(-?\d+)(\.0)?\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"Z|[-+](?:0\d|1[0-7])(?::?[0-5]\d)?"
_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}[T ]{_TIME_PATTERN})({_UTC_OFFSET_PATTERN})?\z"
)


def coerce(col_name: str, data_type: str) -> Column:
    """Cast column ``col_name`` to ``data_type`` using the rules of ``coerce_sql``."""
    return F.expr(coerce_sql(f"CAST({quoted(col_name)} AS string)", data_type))


def coerce_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts the string-typed SQL expression ``expr`` to ``data_type``.

    Integers may end in ``.0``; other numbers must be finite. Booleans accept ``true``, ``True``, ``1``,
    ``false``, ``False`` and ``0``. Dates must match ``yyyy-MM-dd``. Timestamps must be ISO 8601, are assumed to
    be UTC unless they include an offset, and are returned in UTC. Arrays, maps and structs are parsed from JSON.
    """
    match data_type.split("(")[0].split("<")[0]:
        case "tinyint" | "smallint" | "int" | "bigint":
            sql = f"try_cast(regexp_extract({expr}, r'{_INTEGER_PATTERN}') AS {data_type})"
        case "decimal":
            sql = f"CASE WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({expr} AS {data_type}) END"
        case "float" | "double":
            number = f"try_cast({expr} AS {data_type})"
            sql = f"CASE WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('inf') THEN {number} END"
        case "boolean":
            sql = f"""CASE WHEN {expr} IN ('true', 'True', '1') THEN true
                           WHEN {expr} IN ('false', 'False', '0') THEN false END"""
        case "date":
            sql = (
                rf"try_cast(regexp_extract({expr}, r'\A{_DATE_PATTERN}\z', 0) AS date)"
            )
        case "leading_date":
            sql = rf"try_cast(regexp_extract({expr}, r'\A{_DATE_PATTERN}', 0) AS date)"
        case "timestamp" | "timestamp_ntz":
            local_time = f"regexp_extract({expr}, r'{_TIMESTAMP_PATTERN}', 1)"
            utc_offset = f"coalesce(nullif(regexp_extract({expr}, r'{_TIMESTAMP_PATTERN}', 2), ''), 'Z')"
            if data_type == "timestamp":
                sql = f"try_cast({local_time} || {utc_offset} AS timestamp)"
            else:
                sql = f"convert_timezone({utc_offset}, 'UTC', try_cast({local_time} AS timestamp_ntz))"
        case "array" | "map" | "struct":
            sql = f"try_cast(try_parse_json({expr}) AS {data_type})"
        case _:
            sql = f"try_cast({expr} AS {data_type})"
    return sql
