"""Tests for exposure reports that take a list of policies as a table."""

from bordereau.reports.exposure import cat_exposure_ended
from bordereau.reports.exposure_movement import OPENING_TABLE, cat_exposure_movement
from bordereau.sources.store import get_output_table
from tests.support import collect_sorted_rows
from tests.worked import A, B, D, E
from tests.worked.policies import FLEET_TABLES


def test_ended_exposure_is_filtered_by_large_policy_table(spark, book, target):
    source = book(**FLEET_TABLES)
    other_policies_df = spark.range(100_000).selectExpr("string(id) AS policy_number")
    other_policies_df.createOrReplaceTempView("other_policies")
    other_policies_df.union(spark.sql(f"VALUES ('{B}'), ('{B}')")).write.parquet(target)
    assert collect_sorted_rows(
        cat_exposure_ended(spark, source, policy_table=target), "policy_number"
    ) == [(B,)]
    assert cat_exposure_ended(
        spark, source, policy_table="catalog:other_policies"
    ).isEmpty()


def test_exposure_movement_includes_every_policy_in_opening_listing(
    spark, book, target
):
    opening_df = spark.sql(
        f"VALUES ('{A}', 2L, 80.00), ('unknown', 1L, 5.00) AS t(policy_number, vehicles, premium)"
    )
    get_output_table(spark, target, OPENING_TABLE).replace(opening_df)
    movement_df = cat_exposure_movement(
        spark, book(**FLEET_TABLES), listing=f"{target}/{OPENING_TABLE}"
    )
    assert collect_sorted_rows(
        movement_df, "policy_number", "movement", "premium_change"
    ) == [
        (A, "unchanged", 0),
        (D, "added", 10),
        (E, "added", 10),
        ("unknown", "cover_removed", -5),
    ]
