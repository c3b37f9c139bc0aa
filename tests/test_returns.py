"""Tests for as-of price lookups and the dataset build jobs."""

import pytest

from newsdrift.operators.returns import closes_around, forward_returns
from newsdrift.operators.tags import explode_tags
from newsdrift.plans.datasets import (
    build_model,
    build_returns,
    build_sentiment,
    update_returns,
)
from newsdrift.plans.repairs import backdate_latest
from newsdrift.queries.trial import ScratchStore
from newsdrift.schemas import ARTICLES, DOUBLE, LONG, PRICES, build_schema
from newsdrift.sources.inputs import read_dataset
from tests.support import (
    make_article,
    parse_datetime,
    make_bars,
    make_dataframe,
    collect_as_map,
    write_rows,
)

FRIDAY, MONDAY = "2024-01-05", "2024-01-08"


def collect_forward_returns(
    spark, published_at: str, closes: dict[str, float], tickers: str = "A"
) -> list[tuple]:
    tags = explode_tags(
        make_dataframe(spark, ARTICLES, [make_article(1, tickers, published_at)]),
        repeats=True,
    )
    returns = forward_returns(tags, make_dataframe(spark, PRICES, make_bars(closes)))
    return [
        tuple(row)
        for row in returns.select("p0_date", "ret_1d", "ret_2d", "ret_5d").collect()
    ]


def test_horizons_resolve_to_same_bar_over_weekend(spark):
    assert collect_forward_returns(
        spark, "2024-01-06 09:00", {FRIDAY: 10, MONDAY: 15}
    ) == [(parse_datetime(FRIDAY), 0.5, 0.5, None)]


def test_publication_day_bar_is_base_only_if_timestamped_at_midnight(spark):
    closes = {
        "2024-01-04 09:00": 1,
        "2024-01-04 16:00": 10,
        f"{FRIDAY} 09:00": 2,
        MONDAY: 20,
        f"{MONDAY} 16:00": 3,
    }
    assert collect_forward_returns(spark, f"{FRIDAY} 23:00", closes) == [
        (parse_datetime("2024-01-04 16:00"), 1, 1, None)
    ]
    assert collect_forward_returns(spark, f"{FRIDAY} 23:00", closes | {FRIDAY: 5}) == [
        (parse_datetime(FRIDAY), 3, 3, None)
    ]


def test_as_of_lookup_is_unbounded_and_preserves_duplicate_tags(spark):
    closes = {
        "1970-01-01": 10,
        FRIDAY: float("nan"),
        MONDAY: float("inf"),
        "9999-12-31": 5,
    }
    assert (
        collect_forward_returns(spark, FRIDAY, closes, tickers="A,a, A")
        == [(parse_datetime("1970-01-01"), -0.5, -0.5, -0.5)] * 2
    )


def test_unmatched_tags_are_retained_with_reason(spark):
    cases = {
        "no_time": make_article(1, published=None),
        "no_prices": make_article(2, "B", FRIDAY),
        "no_earlier_close": make_article(3, "NOON", FRIDAY),
        "zero_base": make_article(4, published="2024-01-04"),
        "no_later_close": make_article(5, published=MONDAY),
        "ok": make_article(6, published=FRIDAY),
    }
    prices = make_bars({"2024-01-04": 0, FRIDAY: 10, MONDAY: 11}) + make_bars(
        {f"{FRIDAY} 12:00": 1}, "NOON"
    )
    actual = closes_around(
        explode_tags(make_dataframe(spark, ARTICLES, list(cases.values()))),
        make_dataframe(spark, PRICES, prices),
    )
    assert collect_as_map(actual, "outcome", "article_id") == {
        outcome: row["id"] for outcome, row in cases.items()
    }


def test_build_returns_writes_globally_sorted_output(spark, odd_data, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    scratch = ScratchStore(spark, odd_data, "articles", "prices")
    counts = build_returns(spark, scratch.store, scratch.output("returns"))
    files = sorted(read_dataset(spark, scratch.output("returns")).inputFiles())
    output_rows = [
        tuple(row)
        for file in files
        for row in spark.read.parquet(file)["ticker", "published_at"].collect()
    ]
    assert len(files) > 1 and len(output_rows) == counts["rows"]
    assert output_rows == sorted(output_rows)


def test_build_model_reports_dropped_rows_and_rejects_invalid_inputs(spark, tmp_path):
    returns = [
        {"article_id": article_id, "ret_1d": value}
        for article_id, value in [(1, 0.1), (1, 0.1), (1, None), (2, 0.2), (3, 0.3)]
    ]
    scores = [
        {"article_id": 1, "sentiment": 0.5},
        {"article_id": 2, "sentiment": float("nan")},
    ]
    returns_file = write_rows(
        tmp_path / "returns.parquet",
        build_schema(article_id=LONG, ret_1d=DOUBLE),
        returns,
    )
    scores_file = write_rows(
        tmp_path / "scores.parquet",
        build_schema(article_id=LONG, sentiment=DOUBLE),
        scores,
    )
    missing_key_file = write_rows(
        tmp_path / "keyless.parquet", build_schema(sentiment=DOUBLE), scores
    )
    output = tmp_path / "model"

    with pytest.raises(FileNotFoundError):
        build_model(spark, f"{tmp_path}/absent", scores_file, str(output))
    with pytest.raises(ValueError, match="article_id"):
        build_model(spark, returns_file, missing_key_file, str(output))
    assert not output.exists()
    assert build_model(spark, returns_file, scores_file, str(output)) == {
        "kept": 2,
        "dropped": 2,
    }
