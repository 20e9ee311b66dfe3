"""Helpers for reading semi-structured JSON with Spark's variant type.

A ``path`` is the name of a variant column followed by field names and array indexes, e.g.
``Risks.Properties[0].UnitId``. Field names are case-sensitive. Missing values and values that do not
match the requested type return null.
"""

import re
import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Marks the end of the JSON envelope. It is random, so input cannot contain it and close the envelope early.
_SENTINEL_TOKEN = secrets.token_hex(16)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate JSON key. By default Spark rejects such valid JSON.

    This is only available as a session config, which must still be set when the query executes.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(col: Column | str, data_type: str) -> Column:
    """Parse a string containing exactly one well-formed JSON value of ``data_type``; return null otherwise.

    ``from_json`` alone ignores trailing characters and returns partial results for truncated input. To detect both,
    the input is wrapped in a two-part envelope: the input as the only value of the first part, then a sentinel.
    Malformed input fails to parse, changes the number of values or parts, or stops the parser before the sentinel.
    """
    envelope = F.from_json(
        F.concat(
            F.lit('{"parts":[{"value":['),
            col,
            F.lit(f']}},{{"{_SENTINEL_TOKEN}":[]}}]}}'),
        ),
        f"parts array<map<string, array<{data_type}>>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        keys = F.transform(parsed["parts"], lambda part: F.map_keys(part))
        has_one_value = F.array_size(F.get(parsed["parts"], 0)["value"]) == 1
        return (
            parsed["damaged"].isNull()
            & (keys == F.expr(f"array(array('value'), array('{_SENTINEL_TOKEN}'))"))
            & has_one_value
        )

    # Wrap the envelope in an array so it is parsed once even though the predicate references it several times.
    valid_envelope = F.get(F.filter(F.array(envelope), is_valid), 0)
    return F.get(F.get(valid_envelope["parts"], 0)["value"], 0)


def json_as(path: str, data_type: str) -> Column:
    col_name, subpath = re.fullmatch(r"(\w+)(.*)", path).groups()
    return F.try_variant_get(col_name, f"${subpath}", data_type)


def json_text(path: str) -> Column:
    """Extract a value as text: strings are unquoted, JSON null becomes null, and other values become compact JSON."""
    return json_as(path, "string")


def json_elements(path: str) -> Column:
    return json_as(path, "array<variant>")


def json_length(path: str) -> Column:
    return F.array_size(json_as(path, "array<struct<>>"))


def is_json_object(path: str) -> Column:
    return F.isnotnull(json_as(path, "struct<>"))


def is_nonempty_object(path: str) -> Column:
    """Check whether the value is an object with at least one field. Return null if it is not an object."""
    return F.array_size(F.map_keys(json_as(path, "map<string,variant>"))) > 0
