"""Lookups against the code table, which holds multiple code lists keyed by ``code_type``.

A value matches a code when the two are equal as strings. Null never matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode(
    df: DataFrame,
    codes: DataFrame,
    code_type: str,
    value_sql: str,
    how: str = "left",
    **columns: str,
) -> DataFrame:
    """Look up the SQL expression ``value_sql`` in one code list and add ``columns``, each an expression on that list.

    ``how="inner"`` drops rows with no matching code.
    """
    lookup_df = codes.where(F.col("code_type") == code_type).selectExpr(
        "code AS _code",
        *(f"{expression} AS {name}" for name, expression in columns.items()),
    )
    return df.join(lookup_df, F.expr(f"CAST({value_sql} AS string) = _code"), how).drop(
        "_code"
    )


def filter_in_code_list(
    df: DataFrame, codes: DataFrame, code_type: str, value_sql: str
) -> DataFrame:
    return decode(df, codes, code_type, value_sql, "left_semi")


def filter_not_in_code_list(
    df: DataFrame, codes: DataFrame, code_type: str, value_sql: str
) -> DataFrame:
    """Keep rows whose value is not in the code list. As with SQL's ``NOT IN``, null values are dropped too."""
    return decode(
        df.where(f"{value_sql} IS NOT NULL"), codes, code_type, value_sql, "left_anti"
    )
