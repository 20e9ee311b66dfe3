"""Reports on the billing system's accounts, commissions and fees."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.defaults import AS_OF
from bordereau.functions.dates import format_us_date
from bordereau.functions.money import MONEY
from bordereau.operators.codes import decode, filter_in_code_list
from bordereau.operators.joins import distinct_keys_with_flag
from bordereau.operators.ordering import get_latest_records
from bordereau.operators.periods import ADHOC, SCHEDULED, get_run_period
from bordereau.operators.skew import find_hot_keys, salted_join
from bordereau.reconciliation.ledgers import TERM_KEY
from bordereau.sources.catalog import publish_view, register_global_views
from bordereau.sources.store import get_output_table
from bordereau.sources.tables import read_codes, read_tables

ACCOUNT_JOIN_KEY = ["account_number", "policy_num"]
FULL_PAY_PLAN = 1
RENEWAL_STATUS, RENEWAL_REASON = 3, 5

_BILLING_TABLES = (
    "billing_entries",
    "billing_accounts",
    "billing_terms",
    "billing_transactions",
)


def build_statement_fee_query(
    start_expr: str, end_expr: str, entries_table: str, accounts_table: str, codes: str
) -> str:
    """Build the query that totals a period's statement fees by branch state and fee code.

    The arguments are SQL fragments: two date expressions followed by three table names.
    """
    return f"""
        WITH fees AS (
            SELECT account_number, fee_code, count(*) AS entries, sum(amount) AS total
            FROM {entries_table}
            WHERE ledger = 'STATEMENT_FEE' AND entry_date >= {start_expr} AND entry_date < {end_expr}
            GROUP BY account_number, fee_code
        ), accounts AS (
            SELECT account_number, min(branch) AS branch FROM {accounts_table} GROUP BY account_number
        ), branches AS (
            SELECT code, description AS state FROM {codes} WHERE code_type = 'BRANCH'
        )
        SELECT state, fee_code, sum(entries) AS entries, CAST(sum(total) AS {MONEY}) AS total
        FROM fees
        LEFT JOIN accounts USING (account_number)
        LEFT JOIN branches ON code = string(branch)
        GROUP BY state, fee_code
    """


def get_latest_terms(terms: DataFrame) -> DataFrame:
    return get_latest_records(terms, ["policy_num"], ["effective_date"])


def filter_posted_payments(entries: DataFrame, codes: DataFrame) -> DataFrame:
    return filter_in_code_list(
        entries.where("ledger = 'PAYMENT' AND updated = 1"),
        codes,
        "PAYMENT_BATCH",
        "batch_type",
    )


def accounts_with_latest_term(spark: SparkSession, source: str) -> DataFrame:
    """Return every account-policy pair with its latest billing term, if any."""
    accounts, terms = read_tables(spark, source, "billing_accounts", "billing_terms")
    column_renames = {
        name: f"term_{name}" for name in terms.columns if name != "policy_num"
    }
    latest_terms = get_latest_terms(terms).withColumnsRenamed(column_renames)
    return salted_join(accounts, latest_terms, ["policy_num"], "left").select(
        *accounts.columns, *column_renames.values()
    )


def commission_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return commission entries with state, agency, pay plan, renewal indicator and same-day posted payments."""
    entries, accounts, terms, transactions = read_tables(
        spark, source, *_BILLING_TABLES
    )
    codes = read_codes(spark, source)
    commission_columns = (
        "entry_id",
        "entry_date",
        "insured_name",
        "paid_premium",
        "commission_percent",
        "amount",
    )
    commissions = entries.where("ledger = 'COMMISSION'").select(
        *TERM_KEY, "account_number", "agent_code", *commission_columns
    )
    hot_accounts = find_hot_keys(commissions, ["account_number"])
    hot_terms = find_hot_keys(commissions, TERM_KEY)

    renewals = transactions.where(
        f"status = {RENEWAL_STATUS} AND status_reason = {RENEWAL_REASON}"
    )
    pay_plans = (
        decode(terms, codes, "PAY_PLAN", "pay_plan", "inner", plan_name="description")
        .join(
            distinct_keys_with_flag(renewals, ["policy_num"], "is_renewal"),
            "policy_num",
            "left",
        )
        .select(*TERM_KEY, "plan_name", "is_renewal")
    )
    account_states = decode(
        accounts, codes, "BRANCH", "branch", "inner", state="description"
    ).select(*ACCOUNT_JOIN_KEY, "state")
    daily_payments = (
        filter_posted_payments(entries, codes)
        .groupBy("account_number", "entry_date")
        .agg(F.expr(f"CAST(sum(amount) AS {MONEY}) AS amount_paid"))
    )

    enriched = decode(
        commissions,
        codes,
        "BILLING_AGENT",
        "agent_code",
        "inner",
        agency="rtrim(description)",
    )
    enriched = salted_join(enriched, pay_plans, TERM_KEY, hot=hot_terms)
    enriched = salted_join(enriched, account_states, ACCOUNT_JOIN_KEY, hot=hot_accounts)
    enriched = salted_join(
        enriched,
        daily_payments,
        ["account_number", "entry_date"],
        "left",
        hot=hot_accounts,
    )
    return enriched.selectExpr(
        "entry_id",
        "state",
        "policy_num",
        "insured_name",
        "effective_date",
        "agency",
        "if(is_renewal, 'Renewal', 'New') AS new_or_renewal",
        "plan_name AS pay_plan",
        "paid_premium",
        "commission_percent",
        "amount AS commission_amount",
        "amount_paid",
        "entry_date AS payment_date",
    )


def zero_balance_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Publish the fully paid installment policies whose account still has a positive suspense balance."""
    entries, accounts, terms, transactions = read_tables(
        spark, source, *_BILLING_TABLES
    )
    codes = read_codes(spark, source)
    suspense_order = ["sequence_no", "entry_id"]
    suspense_entries = entries.where("ledger = 'SUSPENSE'").select(
        "account_number", "amount", *suspense_order
    )
    suspense_balances = get_latest_records(
        suspense_entries, ["account_number"], suspense_order
    ).where("amount > 0")
    posting_order = [
        "endorsement_date",
        "endorsement",
        "status_reason",
        "insured_fullname",
    ]
    latest_postings = get_latest_records(
        transactions.select(*TERM_KEY, *posting_order), TERM_KEY, posting_order
    )

    installment_terms = get_latest_terms(terms).where(f"pay_plan != {FULL_PAY_PLAN}")
    enriched = decode(
        installment_terms,
        codes,
        "PAY_PLAN",
        "pay_plan",
        "inner",
        plan_name="description",
    )
    enriched = (
        salted_join(
            enriched,
            suspense_balances,
            ["account_number"],
            hot=find_hot_keys(terms, ["account_number"]),
        )
        .join(accounts, ACCOUNT_JOIN_KEY, "left")
        .withColumn("current_balance", F.zeroifnull("balance"))
        .where("current_balance <= 0")
        .join(latest_postings, TERM_KEY, "left")
        .withColumn("effective_date", format_us_date("effective_date"))
    )
    report = decode(
        enriched, codes, "BILL_STATUS", "billing_status", status_name="description"
    ).selectExpr(
        "policy_num",
        "account_number",
        "effective_date",
        "insured_fullname AS insured_name",
        "plan_name AS pay_plan",
        f"if(status_reason = {RENEWAL_REASON}, 'Renewal', 'New') AS new_or_renewal",
        "status_name AS billing_status",
        "current_balance",
        "-amount AS suspense_amount",
    )
    return publish_view(report, "zero_balance_accounts")


def statement_fee_totals_sql(
    spark: SparkSession, source: str, as_of: date = AS_OF, target: str | None = None
) -> DataFrame:
    """Register the billing and code tables as global views, and write statement fees per fee code and branch state.

    The same query runs twice: the last closed month overwrites the table, then the month to date is appended.
    """
    view_names = register_global_views(
        spark, source, ("billing_entries", "billing_accounts", "code_lists")
    )

    def build_report(run_kind: str) -> DataFrame:
        query = build_statement_fee_query(
            ":period_start", ":period_end", *view_names.values()
        )
        fees = spark.sql(query, args=get_run_period(run_kind, as_of)._asdict())
        return fees.select(F.lit(run_kind).alias("run_kind"), "*")

    table = get_output_table(spark, target, "statement_fee_totals")
    table.replace(build_report(SCHEDULED))
    table.append(build_report(ADHOC))
    return table.read()
