"""Per-job test cases with synthetic input rows and expected results calculated by hand from the business rules."""

from typing import NamedTuple

A, B, C, D, E, F = (f"AVPA00000000{digit}" for digit in range(1, 7))


class JobTestCase(NamedTuple):
    """Input ``tables`` and the ``rows`` expected after filtering by ``where`` and selecting ``columns`` (all by default)."""

    tables: dict[str, list[dict]]
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build input rows from column names and tuples, applying ``defaults`` to each. Omitted trailing values are null."""
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def make_code_list(code_type: str, *codes: str, **common_fields) -> list[dict]:
    return [{"code_type": code_type, "code": code, **common_fields} for code in codes]
