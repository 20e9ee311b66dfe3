"""String helpers for SQL quoting, names, labels and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_not_blank(text: Column | str) -> Column:
    """Check whether the string contains a non-space character. Return null for null input."""
    return F.trim(text) != ""


def is_digits(text: Column | str) -> Column:
    return F.rlike(text, F.lit(r"\A[0-9]+\z"))


def concat_null_safe(*cols: Column | str) -> Column:
    """Concatenate columns, treating nulls as empty strings."""
    return F.concat_ws("", *cols)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    return concat_null_safe(first_name, F.lit(" "), last_name)


def format_code_label(name: Column | str, code: Column | str) -> Column:
    """Format a label as ``Name (Code)``, treating nulls as empty strings."""
    return concat_null_safe(name, F.lit(" ("), code, F.lit(")"))


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def capitalize_words(text: Column | str) -> Column:
    """Capitalize each sequence of letters. Unlike ``initcap``, hyphens and apostrophes are also word boundaries."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(
            tokens,
            lambda token: F.when(token.rlike(r"\p{L}"), capitalize(token)).otherwise(
                token
            ),
        ),
        "",
    )


def first_word(text: Column | str) -> Column:
    """Return the text before the first space, or the whole string if it has no spaces."""
    return F.substring_index(text, " ", 1)


def after_first_word(text: Column | str) -> Column:
    """Return the text after the first sequence of spaces, or an empty string if it has no spaces."""
    return F.regexp_replace(text, r"\A[^ ]* *", "")


def join_distinct_sorted(values: Column | str) -> Column:
    """Join an array's distinct non-null elements with commas in ascending order. Return null if there are none."""
    distinct_values = F.sort_array(F.array_distinct(F.array_compact(values)))
    return F.when(
        F.array_size(distinct_values) > 0, F.array_join(distinct_values, ", ")
    )
