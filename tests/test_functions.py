"""Test column functions on hand-picked values. Malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from clipyard.functions import conversions, text
from clipyard.functions.sentiment import valence
from clipyard.functions.strict_json import parse_object


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(function, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"input {input_type}"
        )
        assert dict(input_df.select("input", function(col("input"))).collect()) == cases

    return assert_outputs


def test_to_seconds_ignores_date_components(check):
    no_match = ["P0D", "P1W", "P1WT1H", "xPT5S", "-PT5S", " PT5S", "pt5s", "", None]
    cases = {
        "PT1H2M3S": 3723,
        "PT1H5S": 3605,
        "PT90M": 5400,
        "PT": 0,
        "P1DT2H": 7200,
        "P1Y2M3DT4H5M6S": 14706,
        "PT1.5S": 0,
        "PT1M1.5S": 60,
        "PT5S1M": 5,
        "PT5Sjunk": 5,
        "PT٥S": 0,
        f"PT{2**63 - 1}S": 2**63 - 1,
        f"PT1M{2**63 - 1}S": None,
        f"PT{2**63}S": None,
        f"P{2**63}DT1S": 1,
    }
    check(conversions.to_seconds, cases | dict.fromkeys(no_match))


def test_to_seconds_optionally_includes_days(check):
    cases = {"P1DT2H": 93600, "P1Y2M3DT1S": 259201, "P1D": None, f"P{2**62}DT1S": None}
    check(lambda column: conversions.to_seconds(column, include_days=True), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_counter_returns_null_for_invalid_input(check, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    invalid = [
        "",
        " ",
        "17.5",
        "17.0",
        "12,408",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "٥",
        str(2**63),
        None,
    ]
    cases = {
        "0": 0,
        " 12 ": 12,
        "+3": 3,
        "-4": -4,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
    }
    check(conversions.to_counter, cases | dict.fromkeys(invalid))


def test_to_clock_time_keeps_local_time_and_drops_utc_offset(check):
    malformed = [
        "2023-02-29T00:00:00Z",
        "2022-01-01T24:00:00",
        "2022-01-01T23:59:60",
        "2022-01-01 00:00:00",
        "2022-01-01T00:00:00.1234567Z",
        "2022-01-01T00:00:00.Z",
        "2022-01-01T00:00:00Z\n",
        "0000-01-01T00:00:00",
        "2022-01-01",
        "",
        None,
    ]
    cases = {
        "2022-01-01T00:00:00Z": datetime(2022, 1, 1),
        "2022-01-01T00:00:00.25+05:30": datetime(2022, 1, 1, microsecond=250000),
        "2024-02-29T23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
        "2025-03-09T02:30:00-08:00": datetime(2025, 3, 9, 2, 30),
    }
    check(conversions.to_clock_time, cases | dict.fromkeys(malformed))


def test_words_are_runs_of_letters_marks_and_digits(check):
    cases = {
        "Über-ALL 42_x 😀किसाकि": ["über", "all", "42", "x", "किसाकि"],
        "!": [],
        None: None,
    }
    check(text.words, cases)


def test_hashtags_require_leading_boundary(check):
    cases = {"#A_b\t#a_B x#no (#no ##no\n#ü#no # ": ["a_b", "ü"], "": []}
    check(text.hashtags, cases)


def test_linked_channels_extracts_overlapping_matches(check):
    cases = {
        "/channel/channel/UCb": ["channel", "UCb"],
        "/channel//channel/a-b_c?x": ["a-b_c"],
    }
    check(text.linked_channels, cases)


def test_parse_object_end_marker_cannot_be_spoofed(check):
    # These bodies are deliberately crafted for the test.
    cases = {
        '{"items":[]},{"_end_marker":true}]} junk': False,
        '{"_end_marker":"x"}': True,
    }
    check(lambda body: parse_object(body, "items array<int>").isNotNull(), cases)


def test_valence_handles_words_emoji_and_negation(check):
    cases = {
        "GREAT video 👍🏽": 4,
        "❤️": 3,
        "not very good": -2,
        "it isn&#39;t bad": 2,
        "a knot good enough": 2,
        '<a href="https://best.example">boring</a> https://love.example': -2,
        "": 0,
    }
    check(valence, cases)
    check(lambda column: valence(column, {"toll": 5}), {"Toll, good": 5})
