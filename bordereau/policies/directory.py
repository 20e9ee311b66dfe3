"""Directory of the distinct policy terms across the policy and billing systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.policy_numbers import billing_number
from bordereau.functions.text import is_not_blank
from bordereau.operators.joins import union_keys
from bordereau.sources.tables import read_table

_SOURCE_SYSTEM_SQL = """
    CASE WHEN NOT (in_versions OR in_current) THEN 'billing'
         WHEN in_billing_terms OR in_billing_transactions OR in_commissions THEN 'both'
         ELSE 'policy' END AS known_to
"""


def policy_term_directory(spark: SparkSession, source: str) -> DataFrame:
    """List every term (base number and effective date) in five source tables, flagging which tables contain it."""
    term_key = ["policy_num", "effective_date"]

    def read_policy_terms(table_name: str) -> DataFrame:
        policies = read_table(spark, source, table_name).withColumn(
            "policy_num", billing_number("policy_number")
        )
        return policies.select(*term_key, "policy_number")

    sources = {
        "in_versions": read_policy_terms("policy_versions"),
        "in_current": read_policy_terms("policy_current"),
        "in_billing_terms": read_table(spark, source, "billing_terms").select(
            *term_key
        ),
        "in_billing_transactions": read_table(
            spark, source, "billing_transactions"
        ).select(*term_key),
        "in_commissions": read_table(spark, source, "billing_entries")
        .where("ledger = 'COMMISSION'")
        .select(*term_key),
    }
    terms = union_keys(sources, term_key, policy_number=F.min("policy_number"))
    return terms.where(
        is_not_blank("policy_num") & F.isnotnull("effective_date")
    ).selectExpr("*", _SOURCE_SYSTEM_SQL)
