"""Tests for the daily refresh of a month-partitioned store and the range of returns invalidated by new bars."""

import random
import re
from datetime import date, timedelta

import pytest

from newsdrift.operators.returns import forward_returns
from newsdrift.operators.staleness import StaleRange
from newsdrift.operators.tags import explode_tags
from newsdrift.plans.accounting import changes_since, take_snapshot
from newsdrift.plans.daily import DATASETS, refresh_day, start_by_month, update_datasets
from newsdrift.plans.datasets import build_model, build_returns, build_sentiment
from newsdrift.plans.refresh import refresh
from newsdrift.plans.repairs import set_publication_time
from newsdrift.schemas import ARTICLES, FORWARD_RETURNS, LEXICON, PRICES
from newsdrift.sources.inputs import read_dataset
from newsdrift.sources.store import OUTPUTS, article_table, price_table
from tests.support import (
    make_article,
    assert_same_rows,
    make_bars,
    make_feed_document,
    entry,
    get_parquet_mtimes,
    make_dataframe,
    make_price_line,
    collect_as_map,
    collect_rows,
    make_rss,
    stopped_after_committing,
    write_data_dir,
    write_rows,
)

DAY, FETCHED = "2024-05-22", "2024-05-22 06:00"
CLOSES = {
    f"2024-{month:02d}-{day:02d}": 10 + day
    for month in range(1, 6)
    for day in (1, 10, 20)
}


@pytest.fixture
def inputs(tmp_path) -> str:
    """Write one article per month. `DAY` adds a May bar, a late-arriving January base close of 0, and three stories."""
    return write_data_dir(
        tmp_path / "inputs",
        feeds=[{"feed_seq": 1, "name": "Wire", "url": ""}],
        universe=[{"ticker": "A", "aliases": ["Alpha"]}],
        lexicon=[{"token": "good", "valence": 1.0}],
        articles=[
            make_article(month, "A,A", f"2024-{month:02d}-{3 if month < 5 else 17:02d}")
            for month in range(1, 6)
        ],
        prices=make_bars(CLOSES),
        feed_documents=[
            make_feed_document(
                1,
                make_rss("<link>both</link><title>Alpha is good</title>"),
                "2024-05-22 23:00",
            )
        ],
        feed_entries=[
            entry(1, "earlier", "2024-05-21 06:00", title="Alpha"),
            entry(2, "both", FETCHED, title="The document wins"),
            entry(3, make_article(2)["url"], FETCHED, title="Stored in another month"),
            entry(
                4, "old news", FETCHED, title="Alpha was good", published="2024-03-12"
            ),
        ],
        price_downloads=[
            make_price_line(1, "2024-05-22", "40", FETCHED),
            make_price_line(2, "2024-01-02", "0", FETCHED),
        ],
    )


def assert_same_outputs(spark, store: str, expected_store: str) -> None:
    for name in OUTPUTS:
        actual_df, expected_df = (
            read_dataset(spark, f"{folder}/{name}").drop("id", "article_id")
            for folder in (store, expected_store)
        )
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_interrupted_daily_refresh_writes_only_affected_partitions_and_matches_full_refresh(
    spark, inputs, tmp_path
):
    store = f"{tmp_path}/store"
    start_by_month(spark, inputs, store, before=DAY)
    mtimes, snapshot = get_parquet_mtimes(f"{store}/model"), take_snapshot(spark, store)
    for table_name in ("articles", "returns"):
        with stopped_after_committing(table_name):
            refresh_day(spark, inputs, store, DAY)
    assert refresh_day(spark, inputs, store, DAY)["model"] == {
        "rows": 6,
        "months": ["2024-01", "2024-03", "2024-05"],
    }

    unchanged_partitions = {
        path.split("/")[0]
        for path, _ in mtimes.items() & get_parquet_mtimes(f"{store}/model").items()
    }
    assert unchanged_partitions == {"period=2024-02", "period=2024-04"}
    changes = changes_since(spark, store, snapshot).collect()
    assert all(row.untouched == (row[2:5] == (0, 0, 0)) for row in changes)
    assert {
        row[:5]
        for row in changes
        if not row.untouched and row.dataset in ("articles", "returns")
    } == {
        ("articles", "2024-03", 1, 0, 0),
        ("articles", "2024-05", 1, 0, 0),
        ("returns", "2024-01", 0, 0, 1),
        ("returns", "2024-03", 1, 0, 0),
        ("returns", "2024-05", 1, 1, 0),
    }
    refresh(spark, inputs, f"{tmp_path}/whole")
    assert_same_outputs(spark, store, f"{tmp_path}/whole")

    mtimes = get_parquet_mtimes(store)
    assert not any(
        any(counts.values())
        for counts in refresh_day(spark, inputs, store, DAY).values()
    )
    assert get_parquet_mtimes(store) == mtimes


def test_scores_only_new_articles_unless_existing_articles_or_lexicon_change(
    spark, inputs, tmp_path
):
    store = f"{tmp_path}/store"
    start_by_month(spark, inputs, store, before=DAY)
    counts = refresh_day(spark, inputs, store, DAY)
    assert (
        counts["articles"]["inserted"],
        counts["sentiment"]["scored"],
        counts["returns"]["unchanged"],
    ) == (2, 2, 0)

    set_publication_time(spark, store, 2, "2024-04-11")
    write_rows(
        tmp_path / "inputs" / "lexicon.parquet",
        LEXICON,
        [{"token": "good", "valence": -1.0}],
    )
    assert refresh_day(spark, inputs, store, "2024-05-23")["sentiment"]["scored"] == 8
    model_df = spark.read.parquet(f"{store}/model").distinct()
    assert collect_as_map(model_df, "article_id", "period")[2] == "2024-04"
    assert collect_as_map(model_df.dropna(subset=["title"]), "title", "sentiment") == {
        "Alpha": 0,
        "Alpha was good": -0.25,
    }


def test_repairs_overwrite_only_affected_partitions_and_match_rebuild_after_interruption(
    spark, inputs, tmp_path
):
    store = f"{tmp_path}/store"
    lexicon_path = f"{inputs}/lexicon.parquet"
    start_by_month(spark, inputs, store, before=DAY, buckets=2)
    set_publication_time(spark, store, 2, "2024-04-11")
    counts = update_datasets(spark, store, lexicon_path)
    assert [counts[name]["months"] for name in DATASETS] == [["2024-02", "2024-04"]] * 3
    assert (
        counts["returns"]["rebuilt"],
        counts["sentiment"]["scored"],
        counts["model"]["rows"],
    ) == (4, 2, 4)

    april_mtimes = [
        get_parquet_mtimes(f"{store}/{name}/period=2024-04") for name in DATASETS
    ]
    article_table(spark, store).update(
        make_dataframe(
            spark, ARTICLES, [make_article(3, "A", "2024-03-03", title="Now good")]
        )
    )
    price_table(spark, store).append(
        make_dataframe(spark, PRICES, make_bars({"2024-01-04": 50}, first_id=100))
    )
    with stopped_after_committing("returns"):
        update_datasets(spark, store, lexicon_path)
    assert update_datasets(spark, store, lexicon_path)["model"]["months"] == [
        "2024-01",
        "2024-03",
    ]
    assert [
        get_parquet_mtimes(f"{store}/{name}/period=2024-04") for name in DATASETS
    ] == april_mtimes
    assert not any(
        any(dataset_counts.values())
        for dataset_counts in update_datasets(spark, store, lexicon_path).values()
    )

    returns_path, sentiment_path, model_path = rebuilt_paths = [
        f"{tmp_path}/rebuilt/{name}" for name in DATASETS
    ]
    build_returns(spark, store, returns_path)
    build_sentiment(spark, store, lexicon_path, sentiment_path)
    build_model(spark, returns_path, sentiment_path, model_path)
    for name, rebuilt_path in zip(DATASETS, rebuilt_paths):
        assert_same_rows(
            collect_rows(read_dataset(spark, f"{store}/{name}")),
            collect_rows(read_dataset(spark, rebuilt_path)),
        )


def test_stale_range_covers_all_changed_returns_and_required_bars(spark):
    rng = random.Random(2)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(150)]
    old_bars, new_bars, articles = [], [], []
    for ticker in "ABCDEFGHIJKL":
        timestamps = [
            f"{day} {rng.choice(['00', '00', '16'])}:00"
            for day in rng.choices(days, k=rng.choice([3, 20, 120]))
        ]
        ticker_bars = make_bars(
            {
                timestamp: rng.choice([0, "nan", *range(1, 12)])
                for timestamp in timestamps
            },
            ticker,
        )
        old_bars = old_bars + ticker_bars[2:]
        new_bars = new_bars + ticker_bars[:2]
        articles += [
            make_article(len(articles) + n, ticker, f"{day} 12:00")
            for n, day in enumerate(days)
        ]
    all_tags_df = explode_tags(make_dataframe(spark, ARTICLES, articles))
    all_prices_df = make_dataframe(spark, PRICES, old_bars + new_bars)

    def compute_returns(tags_df, prices_df):
        return forward_returns(tags_df, prices_df).select(
            "ticker", "published_at", *FORWARD_RETURNS.names
        )

    stale_range = StaleRange(make_dataframe(spark, PRICES, new_bars), all_prices_df)
    unchanged_df = stale_range.published_outside(
        compute_returns(all_tags_df, make_dataframe(spark, PRICES, old_bars))
    )
    recomputed_df = compute_returns(
        stale_range.published_within(all_tags_df),
        stale_range.bars_needed(all_prices_df),
    )
    assert_same_rows(
        collect_rows(unchanged_df.union(recomputed_df)),
        collect_rows(compute_returns(all_tags_df, all_prices_df)),
    )
    assert 0 < recomputed_df.count() < unchanged_df.count()
