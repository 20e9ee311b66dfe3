"""Exact arithmetic for monetary amounts. Ties round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def total(amount: str, condition: str = "true") -> Column:
    """Sum a SQL expression over the rows matching ``condition``, rounded to cents. Return 0 if no rows match."""
    return F.expr(
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS {MONEY})"
    )


def totals(*col_names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the column's name."""
    return [total(col_name).alias(col_name) for col_name in col_names]


def array_sum(amounts: str) -> Column:
    """Sum a SQL array of amounts within a row, ignoring nulls. Return null if it has no non-null elements."""
    merge_expr = f"CAST(coalesce(so_far + amount, so_far, amount) AS {MONEY})"
    return F.expr(
        f"aggregate({amounts}, CAST(NULL AS {MONEY}), (so_far, amount) -> {merge_expr})"
    )


def ratio_or_zero(numerator: str, denominator: str, scale: int) -> Column:
    """Divide two SQL expressions, rounding once to ``scale`` decimal places. Return 0 if the denominator is zero."""
    # Narrow the operands first: sums have such high precision that Spark would reduce the quotient's scale to 6.
    quotient = f"try_divide(CAST({numerator} AS decimal(24,4)), CAST({denominator} AS {MONEY}))"
    return F.expr(f"CAST(coalesce({quotient}, 0) AS decimal(18,{scale}))")


def divide_rounded(dividend: str, divisor: str | int) -> Column:
    """Divide two integer SQL expressions and round to the nearest integer.

    Uses only integer arithmetic, which is many times faster per row than decimal division.
    """
    return F.expr(f"(2 * ({dividend})) DIV ({divisor}) - ({dividend}) DIV ({divisor})")


def from_minor_units(minor_units: str, scale: int) -> Column:
    """Convert minor units (e.g. cents when ``scale`` is 2) to a decimal amount."""
    return F.expr(
        f"CAST(({minor_units}) * {10**-scale:.{scale}f} AS decimal(38,{scale}))"
    )


def format_currency(amount: Column | str) -> Column:
    """Format an amount as currency, e.g. ``$1,234.56``, or ``($1.00)`` when negative."""
    return F.call_function(
        "format_number", F.round(amount, 2), F.lit("$#,##0.00;($#,##0.00)")
    )
