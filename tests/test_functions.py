from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from bordereau.functions import dates, money, policy_numbers, text
from bordereau.functions.coercion import LEADING_DATE, coerce
from bordereau.functions.json_values import parse_json_strict
from tests.support import plain


def apply(spark, column, inputs, data_type="string") -> dict:
    df = spark.createDataFrame(
        [(value,) for value in inputs], f"x {data_type}"
    ).coalesce(1)
    return dict(zip(inputs, (plain(value) for (value,) in df.select(column).collect())))


COERCION_CASES = {
    "bigint": {
        "1364.0": 1364,
        "-4": -4,
        "2.5": None,
        "1.00": None,
        "": None,
        "1\n": None,
        "9" * 20: None,
    },
    "double": {
        "1.5": 1.5,
        "1e3": 1000,
        "1e999": None,
        "NaN": None,
        "-Infinity": None,
        " ": None,
        "1d": None,
    },
    "decimal(18,2)": {"15.005": 15.01, "x": None, "1e30": None},
    "boolean": {"True": True, "1": True, "0": False, "TRUE": None, "yes": None},
    "date": {
        "2024-02-29": "2024-02-29",
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-02-29T00:00:00": None,
    },
    LEADING_DATE: {
        "2024-02-29T00:00:00": "2024-02-29",
        "2024/02/29": None,
        "0000-01-01": None,
    },
    "timestamp_ntz": {
        "2024-09-08 00:30:00": "2024-09-08 00:30:00",
        "2025-01-01T22:00:00.5-05:00": "2025-01-02 03:00:00.500000",
        "2025-01-01T00:00:00Z": "2025-01-01 00:00:00",
        "2025-01-01T00:00:00+99:00": None,
        "2025-02-30T00:00:00": None,
        "2025-01-01": None,
    },
    "array<string>": {'["a",1]': ("a", "1"), "a": None},
}


@pytest.mark.parametrize("data_type", COERCION_CASES)
def test_coerce_returns_null_for_invalid_values(strained_spark, data_type):
    expected = COERCION_CASES[data_type] | {None: None}
    assert apply(strained_spark, coerce("x", data_type), expected) == expected


def test_parse_json_strict_requires_single_complete_value(spark):
    # All but the first are deliberately malformed.
    json_strings = [
        ' {"a":"1"} ',
        '{"a":"1"',
        '{"a":"1"}}',
        '{"a":"1"} x',
        '{"a":"1"},{}',
        "{'a':'1'}",
        '{"b":NaN}',
        "",
    ]
    parsed = apply(spark, parse_json_strict("x", "struct<a:string>"), json_strings)
    assert parsed == dict.fromkeys(json_strings) | {json_strings[0]: ("1",)}


def test_integer_division_rounds_half_away_from_zero(spark):
    pairs = [
        (dividend, divisor)
        for dividend in range(-15, 16)
        for divisor in (-10, -3, 1, 2, 7, 10)
    ]
    rounded = apply(
        spark, money.divide_rounded("x.n", "x.d"), pairs, "struct<n:bigint,d:bigint>"
    )
    assert rounded == {
        (n, d): (Decimal(n) / d).quantize(Decimal(1), ROUND_HALF_UP) for n, d in pairs
    }


def test_ratio_is_rounded_only_once(spark):
    just_under_half = Decimal("0.49999999") * 10**8
    pairs = [(just_under_half, Decimal(10**9)), (Decimal(1), Decimal(0))]
    ratios = apply(
        spark,
        money.ratio_or_zero("x.n", "x.d", 1),
        pairs,
        "struct<n:decimal(38,4),d:decimal(38,2)>",
    )
    assert list(ratios.values()) == [0, 0]


def test_format_currency(spark):
    expected = {
        Decimal("1234.565"): "$1,234.57",
        Decimal("-1"): "($1.00)",
        Decimal("-0.001"): "$0.00",
        None: None,
    }
    assert (
        apply(spark, money.format_currency("x"), expected, "decimal(18,3)") == expected
    )


def test_capitalize_words_treats_non_letters_as_word_boundaries(spark):
    expected = {"o'lin-VANE": "O'Lin-Vane", " éMILE x2y": " Émile X2Y", "": ""}
    assert apply(spark, text.capitalize_words("x"), expected) == expected


def test_street_address_splits_on_first_space(spark):
    expected = {
        "12  Oak St": ("12", "Oak St"),
        "PO Box 9": ("PO", "Box 9"),
        "12": ("12", ""),
        None: (None, None),
    }
    assert (
        apply(
            spark, F.array(text.first_word("x"), text.after_first_word("x")), expected
        )
        == expected
    )


def test_sql_string_round_trips_special_characters(spark):
    special_chars = 'it\'s \\ ${java.version} "x" \n é'
    assert (
        spark.range(1).selectExpr(text.sql_string(special_chars)).first()[0]
        == special_chars
    )


def test_next_renewal_number(spark):
    expected = {
        "AVPA1": "AVPA1-1",
        "AVPA1-9": "AVPA1-10",
        "AVPA1-x": "AVPA1-x-1",
        "A-1234567890": "A-1234567890-1",
    }
    assert apply(spark, policy_numbers.next_renewal_number("x"), expected) == expected


def test_office_times_follow_daylight_saving(strained_spark):
    office_times = F.array(
        *dates.office_time_columns(F.col("x").cast("timestamp_ntz"), "at").values()
    )
    assert list(
        apply(
            strained_spark, office_times, ["2025-01-15 12:00", "2025-07-15 12:00"]
        ).values()
    ) == [
        ("2025-01-15 12:00:00", "2025-01-15 07:00:00", "2025-01-15 17:30:00"),
        ("2025-07-15 12:00:00", "2025-07-15 08:00:00", "2025-07-15 17:30:00"),
    ]


def test_early_utc_time_maps_to_previous_business_date():
    assert str(dates.to_business_date(datetime(2025, 8, 1, 2))) == "2025-07-31"
    assert (
        str(
            dates.to_business_date(
                datetime(2025, 8, 1, 2, tzinfo=timezone(timedelta(hours=-4)))
            )
        )
        == "2025-08-01"
    )
