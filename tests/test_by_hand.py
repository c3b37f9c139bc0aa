"""Tests for analyses and reports on small inputs, with expected results computed by hand or with NumPy."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from newsdrift.queries import analysis, monitoring, prices, sentiment
from tests.odd_tables import FIELDS
from tests.support import (
    make_article,
    parse_datetime,
    make_bars,
    get_test_data_dir,
    make_price_line,
    collect_as_map,
    query_duckdb_dataframe,
    write_data_dir,
)

# A single occurrence of either token gives a sentiment score of +/- 1 / sqrt(16).
LEXICON = [{"token": "good", "valence": 1.0}, {"token": "bad", "valence": -1.0}]


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write data where A gains 20% after good news on 3 January, B loses 10% after bad news, and C has a two-day gap."""
    bars = make_bars(
        {"2024-01-02": 10, "2024-01-03": 10, "2024-01-04": 12, "2024-01-05": 12},
        "A",
        open=8.0,
    )
    bars += make_bars(
        {"2024-01-02": 20, "2024-01-03": 20, "2024-01-04": 18, "2024-01-05": 18},
        "B",
        11,
        open=20.0,
    )
    bars += make_bars({"2024-01-02": 5, "2024-01-05": 5}, "C", 21)
    articles = [make_article(1, "A", title="good"), make_article(2, "B", title="bad")]
    return write_data_dir(
        tmp_path_factory.mktemp("market"),
        prices=bars,
        articles=articles,
        lexicon=LEXICON,
    )


def test_event_study(spark, market):
    next_day_df = analysis.event_study_by_label(spark, market).where("day_offset = 1")
    assert collect_as_map(next_day_df, "label", "cumulative_abnormal") == pytest.approx(
        {"Positive": 0.15, "Negative": -0.15}
    )


def test_backtest(spark, market):
    (row,), expected_return = analysis.sentiment_backtest(
        spark, market
    ).collect(), pytest.approx((0.5 + 0.1) / 2)
    assert tuple(row) == (date(2024, 1, 4), 1, 1, expected_return, expected_return, 0)


def test_sentiment_price_panel(spark, market):
    panel_df = (
        sentiment.sentiment_price_panel(spark, market)
        .where("ticker = 'A'")
        .orderBy("trading_day")
    )
    rows = [
        tuple(row)
        for row in panel_df.select(
            "next_return", "n_articles_7d", "mean_sentiment_7d"
        ).collect()
    ]
    assert rows == [(0, 0, None), (0.2, 0, None), (0, 1, 0.25), (None, 1, 0.25)]


def test_price_gaps(spark, market):
    (gap,) = monitoring.price_gaps(spark, market).collect()
    assert tuple(gap) == ("C", date(2024, 1, 3), date(2024, 1, 4), 2, 0)


def test_sentiment_decile_returns(spark, market):
    deciles_df = analysis.sentiment_decile_returns(spark, market).where("horizon = 1")
    assert collect_as_map(deciles_df, "decile", "mean_return") == pytest.approx(
        {1: -0.1, 6: 0.2}
    )


def test_roc_curve(spark, market):
    curve = (
        analysis.sentiment_roc_curve(spark, market).orderBy("threshold_bp").collect()
    )
    assert [tuple(point) for point in curve] == [
        (-2500, 1, 1, 1, 1, 0.5),
        (2500, 1, 0, 1, 0, 1),
    ]


def test_price_load_report(spark, tmp_path):
    lines = [
        make_price_line(1, "2024-01-02", "11"),
        make_price_line(2, "2024-01-03"),
        make_price_line(3, "2024-01-03"),
        make_price_line(4, "2024-01-04", "N/A"),
    ]
    data_dir = write_data_dir(
        tmp_path,
        universe=[{"ticker": "A"}],
        price_downloads=lines,
        prices=make_bars({"2024-01-02": 10}),
    )
    report = prices.price_load_report(spark, data_dir).first()
    assert tuple(report) == ("A", 4, 1, 1, 2, 1, parse_datetime("2024-01-03"))


def test_frame_load_report(spark, tmp_path):
    values_by_day = {
        "2024-01-02": 1.0,
        "2024-01-03": None,
        "2024-01-04": 1.0,
        "2020-01-01": 1.0,
    }
    valid_frame = {
        "ticker": "A",
        "fetched_at": parse_datetime("2024-02-01"),
        "headings": [{"level0": field} for field in FIELDS],
        "bars": [
            {"date": parse_datetime(day), "cells": [value] * 6}
            for day, value in values_by_day.items()
        ],
    }
    headings_without_low = [
        heading for heading in valid_frame["headings"] if heading["level0"] != "Low"
    ]
    frames = [
        valid_frame,
        valid_frame,
        valid_frame | {"ticker": "X"},
        valid_frame | {"bars": None},
        valid_frame | {"headings": headings_without_low},
    ]
    frames = [frame | {"frame_id": frame_id} for frame_id, frame in enumerate(frames)]
    data_dir = write_data_dir(
        tmp_path,
        universe=[{"ticker": "A"}],
        price_frames=frames * 2,
        prices=make_bars({"2024-01-02": 9}),
    )
    assert [
        tuple(row)[2:]
        for row in prices.frame_load_report(spark, data_dir)
        .orderBy("frame_id")
        .collect()
    ] == [
        ("loaded", None, 4, 1, 1, 1, 1, parse_datetime("2024-01-03")),
        ("loaded", None, 4, 1, 1, 0, 2, parse_datetime("2024-01-03")),
        ("unknown_ticker", None, 4, 0, 0, 0, 0, None),
        ("no_data", None, 0, 0, 0, 0, 0, None),
        ("missing_columns", "Low", 4, 0, 0, 0, 0, None),
    ]


def test_unusual_moves(spark, tmp_path):
    closes = [10, 20] * 10 + [10, 100]
    bars = make_bars(
        {
            str(date(2024, 1, 1) + timedelta(days=day)): close
            for day, close in enumerate(closes)
        }
    )
    titles_by_time = {
        "2024-01-20 23:59": "bad",
        "2024-01-21": "good",
        "2024-01-22 23:59": "",
        "2024-01-23": "bad",
    }
    articles = [
        make_article(article_id, "A,A", published, title=title)
        for article_id, (published, title) in enumerate(titles_by_time.items())
    ]
    data_dir = write_data_dir(tmp_path, prices=bars, articles=articles, lexicon=LEXICON)
    (move,) = analysis.unusual_moves_with_news(spark, data_dir).collect()
    z_score = pytest.approx((9 - 0.25) / (0.75 * (20 / 19) ** 0.5))
    assert tuple(move) == (
        "A",
        date(2024, 1, 22),
        date(2024, 1, 21),
        9,
        z_score,
        2,
        1,
        0.125,
    )


def test_regression_requires_at_least_three_days(spark, market):
    fits = (
        analysis.sentiment_regression_with_controls(spark, market)
        .orderBy("horizon")
        .collect()
    )
    assert [tuple(fit) for fit in fits] == [
        (*horizon_and_counts, *[None] * 4)
        for horizon_and_counts in [(1, 2, 1), (2, 2, 1), (5, 0, 0)]
    ]


def test_regression_matches_ols_with_day_fixed_effects(spark):
    data_dir = get_test_data_dir("sf0.01")
    prices_pdf = pd.read_parquet(f"{data_dir}/prices.parquet").sort_values("date")
    prices_pdf["prior"] = (
        prices_pdf["close"]
        / prices_pdf.groupby("ticker")["close"].shift().replace(0, np.nan)
        - 1
    )
    model_pdf = query_duckdb_dataframe(data_dir, "build_model_dataset").drop_duplicates(
        ["article_id", "ticker"]
    )
    model_pdf = model_pdf.merge(
        prices_pdf, left_on=["ticker", "p0_date"], right_on=["ticker", "date"]
    )

    for fit in analysis.sentiment_regression_with_controls(spark, data_dir).collect():
        valid_pdf = model_pdf.dropna(subset=["prior", f"ret_{fit.horizon}d"])
        dummies = pd.get_dummies(valid_pdf["published_at"].dt.normalize()).to_numpy(
            float
        )
        design_matrix = np.c_[valid_pdf[["sentiment", "prior"]], dummies]
        returns = valid_pdf[f"ret_{fit.horizon}d"].to_numpy()
        xtx_inv = np.linalg.inv(design_matrix.T @ design_matrix)
        coefficients = xtx_inv @ design_matrix.T @ returns
        cluster_scores = dummies.T @ (
            design_matrix * (returns - design_matrix @ coefficients)[:, None]
        )
        std_errors = np.sqrt(
            np.diag(xtx_inv @ cluster_scores.T @ cluster_scores @ xtx_inv)[:2]
        )
        assert fit[1:] == pytest.approx(
            (
                *dummies.shape,
                coefficients[0],
                std_errors[0],
                coefficients[1],
                std_errors[1],
            )
        )
