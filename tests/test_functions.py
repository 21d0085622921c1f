"""Test column expressions against hand-computed values. Malformed inputs are synthetic."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martkit.functions import bitmaps, labels, numbers, parsing, properties
from martkit.functions.udfs import scalar_udf
from tests.awkward import INVALID_TIMESTAMPS
from tests.tables import create_df, january


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to a list of values."""

    def apply(column_func, values, data_type="string"):
        df = create_df(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_func(F.col("value"))).collect()]

    return apply


def test_timestamps_keep_microseconds_and_ignore_daylight_saving(evaluate):
    strings = ["2024-02-29 23:59:59.000001", "2023-03-12 02:30:00.5"]
    timestamps = [
        datetime(2024, 2, 29, 23, 59, 59, 1),
        datetime(2023, 3, 12, 2, 30, 0, 500_000),
    ]
    assert evaluate(parsing.parse_time, strings) == timestamps
    assert evaluate(parsing.parse_day, strings) == [ts.date() for ts in timestamps]
    micros = evaluate(numbers.micros_of_day, timestamps, "timestamp_ntz")
    assert micros == [86_399_000_001, 9_000_500_000]


@pytest.mark.parametrize("parse", [parsing.parse_time, parsing.parse_day])
def test_malformed_timestamps_parse_to_null(evaluate, parse):
    assert set(evaluate(parse, [*INVALID_TIMESTAMPS, "0000-01-01 00:00:00"])) == {None}


def test_parse_ip(evaluate):
    cases = {"0.0.0.0": 0, "1.2.3.4": 0x01020304, "255.255.255.255": 2**32 - 1}
    cases |= dict.fromkeys(
        ["1.2.3.04", "1.2.3.256", "1.2.3", "1.2.3.4\n", "a.b.c.d", "", None]
    )
    assert evaluate(parsing.parse_ip, cases) == list(cases.values())


def test_parse_minutes(evaluate):
    cases = {
        "12:30": 12.5,
        "7": 7.0,
        "0:90": 1.5,
        "7:": None,
        "-1:00": None,
        "1e3": None,
        "": None,
    }
    assert evaluate(parsing.parse_minutes, cases) == list(cases.values())


def test_url_origin(evaluate):
    cases = {
        "https://A.example/b": "a.example",
        "x://É#y": "É",
        "app://": "",
        "plain": None,
    }
    assert evaluate(parsing.url_origin, cases) == list(cases.values())


def test_value_equal_to_threshold_falls_in_lower_class(evaluate):
    def classify(value):
        return labels.classify_by_thresholds(value, {"star": 20, "good": 15}, "bad")

    assert evaluate(classify, [20.1, 20.0, 15.0, None], "double") == [
        "star",
        "good",
        "bad",
        "bad",
    ]


def test_classify_referrer_uses_first_literal_substring_match(evaluate):
    def classify(referrer):
        return labels.classify_referrer(referrer, {"t.ex": "Short", "news": "News"})

    referrers = ["https://T.EX/news", "https://news.example", "https://text", "", None]
    assert evaluate(classify, referrers) == [
        "Short",
        "News",
        "Other",
        "Other",
        "Direct",
    ]


def test_safe_divide_treats_zero_denominator_as_one(evaluate):
    def divide_twelve_by(denominator):
        return numbers.safe_divide(F.lit(12), denominator)

    assert evaluate(divide_twelve_by, [0, 4, None], "int") == [12, 3, None]


def test_weeks_start_on_sunday(evaluate):
    assert evaluate(numbers.weekday_from_sunday, [january(1), january(7)], "date") == [
        0,
        6,
    ]


def test_hash_bucket_is_reproducible_outside_spark(evaluate):
    user_ids = ["", "é", "18446744073709551616"]
    digests = [hashlib.md5(f"s:{user_id}".encode()).hexdigest() for user_id in user_ids]
    expected = [int(digest[:8], 16) % 10_000 for digest in digests]
    assert (
        evaluate(lambda user_id: numbers.hash_bucket("s", user_id), user_ids)
        == expected
    )


def test_murmur3_hash64_distinguishes_null_positions(spark):
    df = create_df(
        spark, [("a", None), (None, "a"), (None, None), ("", "")], "x string, y string"
    )
    assert (
        len({row[0] for row in df.select(numbers.murmur3_hash64("x", "y")).collect()})
        == 4
    )


def test_bitmap_stores_latest_day_in_most_significant_bit(evaluate):
    date_lists = [
        [january(31), january(30), january(1)],
        [january(24)] * 2,
        [date(2023, 2, 1)],
        [],
    ]
    bits = evaluate(
        lambda _: bitmaps.dates_to_bitmap("value", january(31), 32),
        date_lists,
        "array<date>",
    )
    assert bits == [0xC0000002, 0x01000000, 0, 0]
    weekly_active = evaluate(
        lambda value: bitmaps.is_active_within(value, 7, 32), bits, "bigint"
    )
    assert weekly_active == [True, False, False, False]


def test_bitmap_must_fit_in_signed_long():
    with pytest.raises(ValueError, match="63 bits"):
        bitmaps.dates_to_bitmap("dates", january(1), 64)


def test_parse_property_map_accepts_only_a_single_valid_json_object(evaluate):
    cases = {'{"a": "1"}': {"a": "1"}, " {} ": {}, '{"a": "1", "a": "2"}': {"a": "1"}}
    cases |= dict.fromkeys(['{"a": "1"} x', '{"a": "1"},{}', "[{}]", "{'a': '1'}"])
    cases |= dict.fromkeys(["null", "", None])
    assert evaluate(properties.parse_property_map, cases) == list(cases.values())


def test_to_json_object_keeps_null_fields(evaluate):
    assert evaluate(lambda _: properties.to_json_object("value"), [None]) == [
        '{"value":null}'
    ]


def test_scalar_udf_skips_null_inputs(evaluate):
    assert evaluate(scalar_udf(str.upper), ["größe", None, "ǆ"]) == [
        "GRÖSSE",
        None,
        "Ǆ",
    ]
    assert evaluate(scalar_udf(len, "int"), ["ab", "ab", "", None]) == [2, 2, 0, None]
