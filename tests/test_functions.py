"""Unit tests for column expressions. All malformed inputs are synthetic."""

from collections.abc import Callable

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from newsdrift.functions import numbers, scores, tags, text, times
from newsdrift.functions.aggregates import correlation
from newsdrift.schemas import DOUBLE, INT, STRING, TIMESTAMP_NTZ, build_schema
from tests.support import parse_datetime, make_dataframe, collect_as_map

INF = float("inf")


@pytest.fixture
def check(spark):
    def check_cases(
        expression: Callable[[Column], Column], cases: dict, data_type=STRING
    ) -> None:
        df = make_dataframe(
            spark,
            build_schema(no=INT, value=data_type),
            [{"no": i, "value": value} for i, value in enumerate(cases)],
        )
        results = collect_as_map(
            df.withColumn("result", expression(col("value"))), "no", "result"
        )
        assert {value: results[i] for i, value in enumerate(cases)} == cases

    return check_cases


def test_parse_feed_time_converts_to_utc_with_second_precision(check):
    cases = {
        "Wed, 08 Oct 2025 07:02:31 +0000": "2025-10-08 07:02:31",
        "Sun, 08 Oct 2025 07:02:31 GMT": "2025-10-08 07:02:31",
        "8 Oct 2025 23:02 -0530": "2025-10-09 04:32:00",
        "8 Oct 2025 00:10 -0030": "2025-10-08 00:40:00",
        "\u00a01 Jan 2025 00:00:00 EDT\n": "2025-01-01 04:00:00",
        "1 Jul 2025 00:00:00 PST": "2025-07-01 08:00:00",
        "29 Feb 2024 12:00 Z": "2024-02-29 12:00:00",
        "2025-10-08": "2025-10-08 00:00:00",
        "2024-03-10T02:30:00": "2024-03-10 02:30:00",
        "2025-10-08 01:00:00.999999999+02:00": "2025-10-07 23:00:00",
        "1969-12-31T23:59:59.5Z": "1969-12-31 23:59:59",
    }
    check(
        times.parse_feed_time,
        {raw: parse_datetime(expected) for raw, expected in cases.items()},
    )


def test_parse_feed_time_returns_null_for_invalid_or_unsupported_input(check):
    invalid = [
        None,
        "",
        "yesterday",
        "2025",
        "2025-1-8",
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "2025-10-08Z",
    ]
    invalid += [
        "2025-10-08T10:00",
        "2025-10-08T24:00:00",
        "2025-10-08T10:00:00+0200",
        "8 Oct 2025 10:00:00",
    ]
    invalid += [
        "8 Oct 25 10:00 GMT",
        "31 Sep 2025 10:00 GMT",
        "8 Oct 2025 10:00 CET",
        "8 October 2025 10:00 GMT",
    ]
    invalid += ["9999-12-31T23:59:59-01:00", "0001-01-01T00:00:00+01:00"]
    check(times.parse_feed_time, dict.fromkeys(invalid))


def test_parse_entered_time_preserves_fractional_seconds(check):
    valid = {
        "2025-10-08": parse_datetime("2025-10-08"),
        "2025-10-08T10:00:00.25Z": parse_datetime("2025-10-08 10:00:00.25"),
    }
    invalid = dict.fromkeys(
        ["2025-10-08 10:00:00.1234567", "2025-10-08T10:00:00+02:00", "2025-10-08\n"]
    )
    check(times.parse_entered_time, valid | invalid)


def test_whole_seconds_truncates_without_rounding(check):
    cases = {
        "2024-03-10 02:30:59.999999": "2024-03-10 02:30:59",
        "1969-12-31 23:59:59.5": "1969-12-31 23:59:59",
    }
    check(
        times.whole_seconds,
        {
            parse_datetime(raw): parse_datetime(expected)
            for raw, expected in cases.items()
        },
        TIMESTAMP_NTZ,
    )


def test_parse_number_accepts_only_standard_numeric_formats(check):
    valid = {
        " 1.5 ": 1.5,
        "+1e3": 1000.0,
        "-.5": -0.5,
        "5.": 5.0,
        "-INF": -INF,
        "+Infinity": INF,
    }
    check(
        numbers.parse_number,
        valid
        | dict.fromkeys([None, "", "NaN", "1,000", "1d", "0x10", "1e", ".", "1 2"]),
    )


def test_volumes_truncate_toward_zero_or_default_to_zero(check):
    cases = {
        1.9: 1,
        -1.9: -1,
        5e9: 5_000_000_000,
        -(2.0**63): -(2**63),
        2.0**63: 0,
        INF: 0,
        float("nan"): 0,
        None: 0,
    }
    check(numbers.whole_or_zero, cases, DOUBLE)


def test_tag_lists_are_split_and_normalized(check):
    check(
        tags.split_tags,
        {" A, ,B,A": ["A", "B", "A"], "\u3000a b\u00a0,": ["a b"], "": [], None: []},
    )
    check(
        lambda value: tags.join_tags(tags.split_tags(value)),
        {"b,É,B,^X,B": "B,^X,b,É", " ": ""},
    )


def test_search_form_normalizes_text(check):
    cases = {
        " E\u0301nergie\u00a0\u3000“A”–B’s\n": 'énergie "a"-b\'s',
        "A\u200bB <I>&amp;": "a\u200bb <i>&amp;",
        "": "",
        None: None,
    }
    check(text.search_form, cases)


def test_strip_markup_keeps_only_visible_text(check):
    cases = {
        "<p>Up <b>5</b>%</p><p>More&nbsp;here</p>": "Up 5% More here",
        "a<script>alert(1)</script><!-- note -->b": "a b",
        "1 < 2 & R&D &copy=3": "1 < 2 & R&D &copy=3",
    }
    check(text.strip_markup, cases)


def test_sentiment_scores_and_labels(check):
    check(
        scores.score_of,
        {0.0: 0.0, 1.0: 0.25, -7.0: -0.875, 1.9: 0.4404, 1e6: 1.0},
        DOUBLE,
    )
    labels = {0.0: "Neutral", 0.01: "Positive", -0.01: "Negative", None: "Neutral"}
    check(lambda _: scores.sentiment_label("value"), labels, DOUBLE)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6), (100, None), (None, -50)], pytest.approx(1)),
        ([(1, 2), (2, 4), (3, None)], None),
        ([(0.1, 1), (0.1, 2), (0.1, 3), (5, None)], None),
        ([], None),
    ],
)
def test_correlation_uses_complete_pairs_only(spark, points, expected):
    df = make_dataframe(
        spark, build_schema(x=DOUBLE, y=DOUBLE), [{"x": x, "y": y} for x, y in points]
    )
    assert df.agg(correlation(col("x"), col("y"))).first()[0] == expected
