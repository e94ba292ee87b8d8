"""Test the cleaning rules against hand-computed expected values."""

import math
import re
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spokehouse.functions import names
from spokehouse.functions.numbers import is_number, parse_number, round_to_long
from spokehouse.functions.text import missing_to_null
from spokehouse.functions.times import parse_time
from spokehouse.operators.summary import (
    daily_median_duration,
    daily_summary,
    ebike_revenue,
)
from spokehouse.operators.trips import unify_trips
from spokehouse.operators.weather import WeatherSource, with_weather_flags
from spokehouse.schemas import COORDINATES, RAW_TRIPS
from spokehouse.session import using_settings
from tests.support import assert_same_rows, make_df, raw_trip, collect_rows


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    with using_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def _assert_maps(spark, column_fn, cases, input_type="string"):
    input_df = spark.createDataFrame(
        list(enumerate(cases)), f"position int, given {input_type}"
    )
    assert_same_rows(
        input_df.select("position", column_fn(F.col("given"))),
        list(enumerate(cases.values())),
    )


def _clean_trips(spark, *trips):
    return unify_trips(make_df(spark, RAW_TRIPS, list(trips)))


def test_parse_time_accepts_only_supported_formats(spark):
    accepted = {
        "2019-07-15 08:01:02.4310": datetime(2019, 7, 15, 8, 1, 2, 431000),
        "2019-7-5 8:1:2.9999999": datetime(2019, 7, 5, 8, 1, 2, 999999),
        "9/1/2014 00:00:25": datetime(2014, 9, 1, 0, 0, 25),
        "\t1/1/2015 0:01 ": datetime(2015, 1, 1, 0, 1),
        " 2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    }
    rejected = [
        None,
        "",
        "2/30/2015 0:01",
        "2019-07-15",
        "2019-07-15T08:01:02",
        "2019-07-15 08:01",
        "1/1/15 0:01",
    ]
    _assert_maps(spark, parse_time, accepted | dict.fromkeys(rejected))


def _reference_parse_timestamp(text):
    iso_match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(?:\.(\d+))?", text.strip()
    )
    us_match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d?)(?::(\d\d?))?", text.strip()
    )
    with suppress(ValueError):
        if iso_match:
            return datetime(
                *map(int, iso_match.groups()[:6]),
                int((iso_match[7] or "").ljust(6, "0")[:6]),
            )
        if us_match:
            return datetime(
                *(int(field or 0) for field in us_match.group(3, 1, 2, 4, 5, 6))
            )
    return None


def test_parse_time_matches_reference_on_generated_typos(spark):
    mutated_texts = {
        text[:position] + typo + text[position + num_replaced :]
        for text in (
            "2020-02-29 23:59:59",
            "1000-10-10 20:00:00.000050",
            "10/10/1582 3:04",
            "2/28/2100 00:50:50",
        )
        for position in range(len(text) + 1)
        for typo in ("", *"0123469-/:.+TZ \t\n\x01")
        for num_replaced in (0, 1, 2)
    }
    _assert_maps(
        spark,
        parse_time,
        {text: _reference_parse_timestamp(text) for text in mutated_texts},
    )


def test_round_to_long(spark):
    cases = {
        1966.0: 1966,
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        math.nan: None,
        1e30: None,
        None: None,
    }
    _assert_maps(spark, round_to_long, cases, "double")


def test_number_parsing_and_validation(spark):
    valid = {
        "1966.0": 1966.0,
        "-.5": -0.5,
        "5.": 5.0,
        "\xa0+1.2E3 ": 1200.0,
        "-nan": math.nan,
        "-INF": -math.inf,
    }
    invalid = [
        "1,204",
        "15d",
        "0x1p3",
        "-",
        ".",
        "1-2",
        "1.2.3",
        " ",
        "--nan",
        "+-nan",
        "1e",
    ]
    _assert_maps(spark, parse_number, valid | dict.fromkeys(invalid))
    _assert_maps(
        spark, is_number, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_default_null_markers(spark):
    preserved = [" ", " Mill St ", "NaN", "N", "0", "nullable", "\\n\\n"]
    null_markers = [None, "", "\\N", "null", "N/A", "\tna\xa0"]
    _assert_maps(
        spark,
        missing_to_null,
        {text: text for text in preserved} | dict.fromkeys(null_markers),
    )


def test_custom_null_markers(spark):
    cases = {
        "-999": None,
        " ? ": None,
        "Absent": None,
        "NULL": "NULL",
        "-9990": "-9990",
    }
    _assert_maps(
        spark, lambda text: missing_to_null(text, ["-999", "?", "absent"]), cases
    )


def test_derives_output_name_and_system_from_archive_name(spark):
    output_names = {
        "jc-201601.csv.ZIP": "uniform/jc-201601.csv.gz",
        "a b/2020.zip": "uniform/a b/2020.csv.gz",
    }
    _assert_maps(spark, names.output_name_of, output_names)
    _assert_maps(
        spark,
        names.system_of,
        {"x/jc-1.zip": "JC", "JC-x/1.zip": "NYC", "JC1.zip": "NYC"},
    )


def test_derives_trip_date_and_duration(spark):
    trips = _clean_trips(
        spark,
        raw_trip(started_at="2021-06-01 23:58:00", ended_at="2021-06-02 00:05:00"),
        raw_trip(started_at="2021-06-01 08:00:00.9", ended_at="2021-06-01 08:00:02.1"),
        raw_trip(started_at="2021-03-14 01:50:00", ended_at="2021-03-14 03:10:00"),
        raw_trip(ended_at="2021-06-01 07:59:00"),
        raw_trip(tripduration=30.5),
        raw_trip(tripduration=math.nan),
        raw_trip(ended_at="soon"),
    )
    june, march = date(2021, 6, 1), date(2021, 3, 14)
    expected = [
        (june, 420),
        (june, 2),
        (march, 4800),
        (june, -60),
        (june, 31),
        (june, 600),
    ]
    assert collect_rows(trips.select("trip_date", "duration_seconds")) == expected


def test_straight_line_distance(spark):
    cases = {
        (40.0, -74.0, 41.0, -74.0): pytest.approx(111.195080),
        (0.0, 179.5, 0.0, -179.5): pytest.approx(111.195080),
        (40.0, -74.0, 40.0, -74.0): 0.0,
        (0.0, 0.0, 41.0, -74.0): None,
        (40.0, -74.0, None, -74.0): None,
        (40.0, math.nan, 41.0, -74.0): None,
        (90.5, -74.0, 41.0, -74.0): None,
    }
    trips = _clean_trips(
        spark, *(raw_trip(**dict(zip(COORDINATES, coords))) for coords in cases)
    )
    assert [trip.distance_km_straight_line for trip in trips.collect()] == list(
        cases.values()
    )


def test_median_duration_uses_lower_middle_value(spark):
    trips = _clean_trips(
        spark,
        *(raw_trip(tripduration=seconds) for seconds in (600.0, 60.0, 180.0, 120.0)),
    )
    assert daily_summary(trips).first().median_trip_duration_minutes == 2.0
    assert daily_median_duration(trips).first().median_trip_duration_minutes == 2.0


def test_ebike_revenue_with_custom_rates(spark):
    trips = _clean_trips(
        spark,
        *(
            raw_trip(rideable_type="electric_bike", tripduration=s)
            for s in (-5.0, 60.0, 61.0)
        ),
    )
    assert ebike_revenue(trips, {"member": 7}).first().revenue_cents == 21
    assert ebike_revenue(trips, {}).first().revenue_cents is None


def test_weather_maps_custom_columns_and_converts_celsius(spark):
    readings = spark.createDataFrame(
        [("2021-01-01", 0, 100.0, math.nan, 0.01, None)],
        "day string, t int, hi double, lo double, p double, s double",
    )
    mapped_df = with_weather_flags(
        readings, WeatherSource("day", "t", "hi", "lo", "p", "s", celsius=True)
    )
    assert collect_rows(mapped_df) == [
        (date(2021, 1, 1), 32.0, 212.0, None, 0.01, None, True, False)
    ]
