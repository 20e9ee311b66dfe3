"""Reports and metrics exposed as parameterised SQL functions.

Spark inlines SQL functions into the calling query and optimises the combined plan: it prunes the columns that the
caller does not use, and rewrites the per-row account balance lookup as one aggregation and a join.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bordereau.defaults import AS_OF, YEAR_START
from bordereau.functions.money import MONEY
from bordereau.functions.text import quoted
from bordereau.reports.billing import build_statement_fee_query
from bordereau.reports.trucking import build_statement_query
from bordereau.sources.catalog import publish_view
from bordereau.sources.tables import CATALOG_PREFIX, read_table


class SqlFunction(NamedTuple):
    """A SQL function definition. ``body`` refers to each of the input ``tables`` by a ``{name}`` placeholder."""

    signature: str
    body: str
    tables: tuple[str, ...]


SQL_FUNCTIONS = {
    "trucking_statement": SqlFunction(
        "(as_of date) RETURNS TABLE",
        build_statement_query(
            "as_of", "{policy_versions}", "{vehicles}", "{code_lists}"
        ),
        ("policy_versions", "vehicles", "code_lists"),
    ),
    "statement_fee_totals": SqlFunction(
        "(period_start date, period_end date) RETURNS TABLE",
        build_statement_fee_query(
            "period_start",
            "period_end",
            "{billing_entries}",
            "{billing_accounts}",
            "{code_lists}",
        ),
        ("billing_entries", "billing_accounts", "code_lists"),
    ),
    "account_balance": SqlFunction(
        f"(account bigint) RETURNS {MONEY}",
        "coalesce((SELECT max(balance) FROM {billing_accounts} WHERE account_number = account), 0)",
        ("billing_accounts",),
    ),
}

TRUCKING_ROLLFORWARD_SQL = f"""
    SELECT policy_number,
           nvl2(opening.policy_ref, opening.unearned_total, 0) AS opening_unearned,
           CAST(closing.written_total - nvl2(opening.policy_ref, opening.written_total, 0) AS {MONEY}) AS written,
           CAST(closing.earned_total - nvl2(opening.policy_ref, opening.earned_total, 0) AS {MONEY}) AS earned,
           closing.unearned_total AS closing_unearned,
           closing.account_number,
           account_balance(closing.account_number) AS account_balance
    FROM trucking_statement(:closing_date) AS closing
    LEFT JOIN trucking_statement(:opening_date) AS opening USING (policy_number)
"""


def register_sql_functions(
    spark: SparkSession, source: str, *function_names: str, database: str | None = None
) -> None:
    """Register the named ``SQL_FUNCTIONS`` (all of them by default) over the tables in ``source``.

    - ``trucking_statement(as_of)``: the full statement as of any date, with profile, truck counts and account.
    - ``statement_fee_totals(period_start, period_end)``: statement fees by branch state and code.
    - ``account_balance(account)``: the maximum balance across an account's links; 0 if it has none or is null.

    Functions are session-scoped by default. If ``database`` is given, they persist in the catalog and are available to
    any session that has run ``USE <database>``; the source must then be in the catalog too.
    """
    if database and not source.startswith(CATALOG_PREFIX):
        raise ValueError("functions in a database need a source in the catalog")

    def resolve_table_name(table: str) -> str:
        if database:
            return f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        publish_view(read_table(spark, source, table), f"input_{table}")
        return f"input_{table}"

    for name in function_names or SQL_FUNCTIONS:
        signature, body, tables = SQL_FUNCTIONS[name]
        function_clause = (
            f"FUNCTION {quoted(database)}.{name}"
            if database
            else f"TEMPORARY FUNCTION {name}"
        )
        body = body.format_map({table: resolve_table_name(table) for table in tables})
        spark.sql(f"CREATE OR REPLACE {function_clause}{signature} RETURN {body}")


def trucking_rollforward_sql(
    spark: SparkSession, source: str, as_of: date = AS_OF, year_start: date = YEAR_START
) -> DataFrame:
    """Roll each trucking policy's unearned premium forward from ``year_start``, and include its account balance.

    A single SQL query calls the statement function for both dates. Policies missing from the opening statement get
    opening amounts of zero.
    """
    register_sql_functions(spark, source, "trucking_statement", "account_balance")
    return spark.sql(
        TRUCKING_ROLLFORWARD_SQL,
        args={"opening_date": year_start, "closing_date": as_of},
    )
