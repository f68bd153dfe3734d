"""Test column expressions on edge cases and synthetic malformed strings."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from starmart.functions import arrays, bits, geo, storm_ids, text, time
from tests.support import settings

VALUE_COLUMN = "value"


@pytest.fixture
def evaluate(table):
    """Provide a helper that evaluates a single-column expression and returns {input: result}."""

    def evaluate_expression(expression, values, data_type="string"):
        df = table(f"{VALUE_COLUMN} {data_type}", zip(values))
        return dict(df.select(VALUE_COLUMN, expression(F.col(VALUE_COLUMN))).collect())

    return evaluate_expression


def test_clean_name_trims_only_spaces_and_preserves_accents(evaluate):
    expected = {
        " Ann ": "ann",
        "\tAnn": "\tann",
        "Ann\u00a0": "ann\u00a0",
        "ÉVA": "éva",
    }
    expected |= dict.fromkeys(["", "   ", None])
    assert evaluate(text.clean_name, expected) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_whole_number_parses_only_ascii_integers_in_int32_range(spark, evaluate, ansi):
    expected = {"7": 7, "+7": 7, "-99": -99, "007": 7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ["2147483648", "7.0", "7e1", "7\t", "7\n", "٧", "+", "", None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(text.whole_number, expected) == expected


def test_lines_split_at_every_comma_even_within_quotes(evaluate):
    expected = {
        "a,b,c": ("a", "b"),
        '"a,b"': ('"a', 'b"'),
        "a": ("a", None),
        ",": ("", ""),
    }
    fields = evaluate(
        lambda line: struct(*text.split_comma_fields(line, "xy").values()), expected
    )
    assert fields == expected


def test_parse_coordinate_validates_hemisphere_and_range(evaluate):
    expected = {"24.3N": 24.3, "24.3S": -24.3, "90N": 90.0, "0.0S": 0.0}
    expected |= dict.fromkeys(
        ["90.1N", "24.3", "24.3n", "24.N", "-24N", "24.3E", "NaNN", None]
    )
    degrees = evaluate(lambda col: geo.parse_coordinate(col, "N", "S", 90), expected)
    assert degrees == expected
    assert math.copysign(1, degrees["0.0S"]) == 1


def test_longitudes_wrap_at_antimeridian(evaluate):
    expected = {181.0: -179.0, -358.0: 2.0, 180.0: 180.0, -180.0: -180.0, 0.0: 0.0}
    assert evaluate(geo.wrap_longitude, expected, "double") == expected


@pytest.mark.parametrize(
    ("start", "end", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((20.1, -70.3), (20.1, -70.3), 0),
        ((90, 0), (-90, 0), 180),
    ],
)
def test_great_circle_km_returns_shortest_distance(table, start, end, degrees):
    position_type = "struct<latitude: double, longitude: double>"
    segments_df = table(f"a {position_type}, b {position_type}", [(start, end)])
    distance_km = segments_df.select(
        geo.great_circle_km(F.col("a"), F.col("b"))
    ).first()[0]
    assert distance_km == pytest.approx(
        math.radians(degrees) * geo.EARTH_RADIUS_KM, abs=0, rel=1e-9
    )


def test_storm_id_requires_two_uppercase_letters_and_six_digits(evaluate):
    expected = {
        "KV012001": True,
        "kv012001": False,
        "KV01200": False,
        "KV012001\n": False,
    }
    assert evaluate(storm_ids.is_storm_id, expected) == expected


def test_clock_ignores_daylight_saving_time(evaluate):
    timestamps = [datetime(2001, 4, 1), datetime(2001, 4, 2)]
    seconds = evaluate(time.clock, timestamps, "timestamp_ntz")
    assert seconds[timestamps[1]] - seconds[timestamps[0]] == time.DAY
    assert seconds[timestamps[0]] % time.DAY == 0


def test_decades_round_down(evaluate):
    expected = {1990: 1990, 1999: 1990, -1: -10}
    assert evaluate(time.decade_of, expected, "int") == expected


def test_lookup_by_index_fills_gaps_with_zero(evaluate):
    actual = evaluate(
        lambda index: arrays.lookup_by_index(index, {0: -(2**62), 2: 5}),
        range(3),
        "int",
    )
    assert actual == {0: -(2**62), 1: 0, 2: 5}


def test_single_bit_wraps_position_modulo_64(evaluate):
    expected = {0: 1, 40: 2**40, 63: -(2**63), 65: 2, -2: 2**62}
    assert evaluate(bits.single_bit, expected, "bigint") == expected
