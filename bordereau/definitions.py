"""Reference DuckDB SQL queries that define each job's expected output with default parameters.

The queries live next to the jobs, in each package's ``sql`` directory. They favor readability over
scalability, and the tests compare each job's output with its reference query.
"""

from pathlib import Path


def get_sql_definitions() -> dict[str, str]:
    """Return the available reference queries, keyed by job name. Queries refer to input tables by name."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
