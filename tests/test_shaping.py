"""Tests for the schema, nested data and period operators."""

from datetime import date

import pytest

from bordereau.operators import periods
from bordereau.operators.nested import (
    explode_arrays,
    flatten_structs,
    explode_with_ordinal,
    rebuild_structs,
)
from bordereau.operators.schema import (
    align_types,
    normalize_nulls,
    conform_to_schema,
    drop_empty_columns,
    cast_void_columns_to_string,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("separator", ["_", "."])
def test_flatten_and_rebuild_structs_round_trip(spark, separator):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('b', named_struct('c', 'x'), 'list', array(1, 2)) AS a"
    )
    flat_df = flatten_structs(nested_df, separator)
    assert flat_df.columns == ["id", separator.join("abc"), f"a{separator}list"]
    assert rebuild_structs(flat_df, nested_df.schema).collect() == nested_df.collect()


def test_rebuild_structs_prefers_full_paths_over_leaf_names(spark):
    flat_df = spark.sql("SELECT 1 AS `a.x`, 2 AS a_x, 3 AS x, 4 AS a_y, 5 AS y, 6 AS z")
    assert collect_sorted_rows(
        rebuild_structs(flat_df, "a struct<x:int, y:int, z:int, other:int>")
    ) == [((1, 4, 6, None),)]


def test_explode_with_ordinal_is_one_based(spark):
    arrays_df = spark.sql(
        "VALUES (1, NULL), (2, array()), (3, array('a', NULL)) AS t(id, list)"
    )
    assert collect_sorted_rows(
        explode_with_ordinal(arrays_df, "list", "n", "e"), "id", "n", "e"
    ) == [(3, 1, "a"), (3, 2, None)]
    outer_df = explode_with_ordinal(arrays_df, "list", "n", "e", keep_childless=True)
    assert collect_sorted_rows(outer_df, "id", "n") == [
        (1, None),
        (2, None),
        (3, 1),
        (3, 2),
    ]


def test_only_arrays_of_structs_are_exploded(spark):
    df = spark.sql(
        "SELECT array(struct(1), struct(2)) AS a, slice(array(struct(1)), 1, 0) AS b, array(7, 8) AS c"
    )
    assert collect_sorted_rows(explode_arrays(df)) == [
        ((1,), None, (7, 8)),
        ((2,), None, (7, 8)),
    ]


def test_conform_to_schema_resolves_columns_by_name(spark):
    conformed_df = conform_to_schema(
        spark.sql("SELECT '2' AS B, 1 AS a, 0 AS extra"), "a bigint, b int, c date"
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "int"), ("c", "date")]
    assert collect_sorted_rows(conformed_df) == [(1, 2, None)]


def test_align_types_casts_drifted_columns_to_stored_types(spark):
    drifted_df = spark.sql(
        "SELECT 1364.0D AS n, 1 AS flag, 5 AS label, array(1) AS list, 'kept' AS other"
    )
    stored_types = {
        "N": "bigint",
        "flag": "boolean",
        "label": "string",
        "list": "string",
    }
    assert collect_sorted_rows(align_types(drifted_df, stored_types)) == [
        (1364, True, "5", "[1]", "kept")
    ]


def test_missing_value_placeholders_are_normalized_to_null(spark):
    df = spark.sql("""
        VALUES (double('nan'), 'NaN', array()), (double('-inf'), 'nan', NULL), (1.5D, 'NAN', array(1)) AS t(x, y, z)
    """)
    assert collect_sorted_rows(normalize_nulls(df)) == [
        (None, None, None),
        (None, None, None),
        (1.5, "NAN", (1,)),
    ]


def test_all_null_columns_are_dropped_and_void_columns_are_cast_to_string(spark):
    df = spark.sql("SELECT 1 AS id, NULL AS untyped, int(NULL) AS empty")
    assert drop_empty_columns(df).columns == ["id"]
    assert drop_empty_columns(df.limit(0)).columns == df.columns
    assert cast_void_columns_to_string(df).dtypes == [
        ("id", "int"),
        ("untyped", "string"),
        ("empty", "int"),
    ]


def test_periods_are_half_open_and_may_overlap(spark):
    days_df = spark.sql(
        "SELECT explode(array(DATE'2025-01-31', DATE'2025-02-01', DATE'2025-03-01', NULL)) AS day"
    )
    as_of = date(2025, 2, 10)
    overlapping_periods = [
        periods.calendar_month(as_of),
        periods.year_to_month_end(as_of),
    ]
    assert collect_sorted_rows(
        periods.assign_periods(days_df, "day", overlapping_periods),
        "day",
        "period_start",
    ) == [
        ("2025-01-31", "2025-01-01"),
        ("2025-02-01", "2025-01-01"),
        ("2025-02-01", "2025-02-01"),
    ]


def test_january_period_is_deduplicated_across_three_report_ranges():
    ranges = periods.build_report_ranges(date(2025, 1, 20), open_months=1)
    assert len(ranges) == 15
    assert len(periods.distinct_periods(ranges)) == 13


def test_unknown_run_kind_raises_value_error():
    with pytest.raises(ValueError, match="run_kind"):
        periods.get_run_period("weekly", date(2025, 1, 1))
