"""Parse raw JSON payloads from the landing zone. A payload is valid if it is one JSON object with a non-null ``id``.

If an object has duplicate keys, the last value is kept.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.concurrency import ensure_min_parallelism
from bordereau.functions.json_values import allow_duplicate_json_keys, parse_json_strict
from bordereau.operators.ordering import get_latest_records
from bordereau.sources.tables import read_table

_REJECT_REASON_SQL = """
    CASE WHEN policy_ref IS NOT NULL THEN NULL
         WHEN doc IS NOT NULL THEN 'missing_id'
         WHEN trim(body) != '' THEN 'not_an_object'
         ELSE 'empty_body' END
"""


def read_deliveries(
    spark: SparkSession, source: str, table: str = "policy_documents"
) -> DataFrame:
    """Read a landing table, repartitioning if needed so that parsing uses all cores."""
    return ensure_min_parallelism(read_table(spark, source, table))


def parse_fields(
    deliveries_df: DataFrame, *fields: str, as_type: str = "variant"
) -> DataFrame:
    """Add ``policy_ref``, the reject reason (``fault``) and a column for each requested top-level field.

    Fields are returned as variants, or as JSON text with ``as_type="string"``; both accept any JSON value. The rest
    of the payload is validated but not materialized, which is several times faster than a full parse.
    """
    schema_ddl = ", ".join(["id: variant", *(f"{name}: {as_type}" for name in fields)])
    parsed_df = _parse(
        deliveries_df, parse_json_strict("body", f"struct<{schema_ddl}>")
    )
    return parsed_df.selectExpr("* EXCEPT (doc)", *(f"doc.{name}" for name in fields))


def parse_bodies(deliveries_df: DataFrame) -> DataFrame:
    """Add ``policy_ref``, the reject reason (``fault``) and ``doc``, a map of all top-level fields."""
    map_type = "map<string, variant>"

    def deduplicate_keys(doc: Column) -> Column:
        has_duplicate_keys = F.size(F.array_distinct(F.map_keys(doc))) < F.size(doc)
        return F.when(
            has_duplicate_keys, F.parse_json("body").cast(map_type)
        ).otherwise(doc)

    return _parse(
        deliveries_df,
        F.transform(F.array(parse_json_strict("body", map_type)), deduplicate_keys)[0],
    )


def documents(
    deliveries_df: DataFrame, *fields: str, as_type: str = "variant"
) -> DataFrame:
    """Return valid deliveries, including duplicates, with ``policy_ref`` and the requested top-level fields."""
    return (
        parse_fields(deliveries_df, *fields, as_type=as_type)
        .where("policy_ref IS NOT NULL")
        .drop("fault")
    )


def get_latest_deliveries(
    df: DataFrame, keys: Sequence[str] = ("policy_ref",)
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``landing_id``."""
    return get_latest_records(df, keys, ["landing_id"]).drop("landing_id")


def split_by_landing_date(
    deliveries_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into those that landed before ``cutoff`` and those that landed on or after it."""
    return deliveries_df.where(f"landed_at < DATE'{cutoff}'"), deliveries_df.where(
        f"landed_at >= DATE'{cutoff}'"
    )


def _parse(deliveries_df: DataFrame, doc: Column) -> DataFrame:
    allow_duplicate_json_keys(deliveries_df.sparkSession)
    # Use a generator to parse only once: Spark would inline a plain column expression into every filter that uses it.
    parsed_once = F.explode(F.array(doc))
    return (
        deliveries_df.withColumn("doc", parsed_once)
        .withColumn("policy_ref", F.expr("string(doc['id'])"))
        .withColumn("fault", F.expr(_REJECT_REASON_SQL))
    )
