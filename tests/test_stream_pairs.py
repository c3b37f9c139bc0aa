"""Tests for the stateful stream-stream join, validated against the batch join."""

import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from newsdrift.queries.catalog import load_sql
from newsdrift.schemas import TABLES
from newsdrift.streaming import asof_state
from newsdrift.streaming.jobs import stream_pairs
from newsdrift.streaming.pairs import read_pairs
from tests.support import (
    make_article,
    assert_same_rows,
    parse_datetime,
    make_bars,
    get_parquet_mtimes,
    collect_rows,
    query_duckdb_rows,
    stopped_after_committing,
    write_data_dir,
    write_rows,
)

LEXICON = [{"token": "good", "valence": 1.0}]


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes articles and price bars, then runs the stream from its checkpoint."""
    lexicon_path = write_rows(tmp_path / "lexicon.parquet", TABLES["lexicon"], LEXICON)

    def write_inputs_and_run(articles=(), prices=()) -> dict:
        for name, rows in {"articles": articles, "prices": prices}.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                write_rows(
                    tmp_path
                    / name
                    / f"{len(get_parquet_mtimes(tmp_path / name))}.parquet",
                    TABLES[name],
                    rows,
                )
        locations = (
            f"{tmp_path}/{name}" for name in ("articles", "prices", "pairs", "state")
        )
        return stream_pairs(spark, lexicon_path, *locations)

    return write_inputs_and_run


def test_new_and_late_prices_update_pairs_without_rewriting_other_partitions(
    spark, arrive, tmp_path
):
    def read_outcomes() -> dict:
        return {
            row.article_id: (row.status, row.ret_1d)
            for row in read_pairs(spark, f"{tmp_path}/pairs").collect()
        }

    articles = [
        make_article(1, "A,A"),
        make_article(2, "A", "9999-12-01"),
        make_article(3, "A", None),
    ]
    assert arrive(articles, make_bars({"2024-01-02": 10, "2024-01-05": 20})) == {
        "batches": 1,
        "new": 2,
        "corrected": 0,
    }
    assert read_outcomes() == {1: ("partial", 1), 2: ("waiting", None)}
    future_mtimes = get_parquet_mtimes(tmp_path / "pairs" / "period=9999-12")

    assert arrive(articles, make_bars({"2024-01-04": 15, "2024-02-01": 5})) == {
        "batches": 1,
        "new": 0,
        "corrected": 1,
    }
    assert read_outcomes() == {1: ("complete", 0.5), 2: ("waiting", None)}
    arrive(prices=make_bars({"2024-01-03": 0}))
    assert read_outcomes() == {1: ("zero_base", None), 2: ("waiting", None)}
    assert future_mtimes and future_mtimes == get_parquet_mtimes(
        tmp_path / "pairs" / "period=9999-12"
    )


def test_stream_matches_batch_after_out_of_order_events_and_restart(
    spark, arrive, tmp_path, monkeypatch
):
    monkeypatch.setattr("newsdrift.sources.table.SMALL_TABLE_BYTES", 0)
    rng = random.Random(4)

    def generate_timestamp() -> str:
        return str(
            datetime(1969, 12, 1)
            + timedelta(rng.randrange(70), hours=rng.choice([0, 0, 2.5, 9, 16]))
        )

    tags = ["HOT", "HOT,A", "B, C", "UNPRICED", " ", None]
    articles = [
        make_article(
            id, rng.choice(tags), generate_timestamp(), title=rng.choice(["good", None])
        )
        for id in range(900)
    ]
    closes = [
        ({generate_timestamp(): rng.choice([0, "inf", *range(1, 9)]) for _ in range(n)})
        for n in (150, 30, 8, 1)
    ]
    prices = [
        bar
        for ticker_closes, ticker in zip(closes, ["HOT", "A", "B", "C"])
        for bar in make_bars(ticker_closes, ticker)
    ]
    rng.shuffle(prices)

    arrive(articles[:300], prices[:20])
    with stopped_after_committing("pairs"):
        arrive(articles[300:600], prices[20:90])
    arrive(articles[500:], prices[70:])

    data_dir = write_data_dir(
        tmp_path / "whole", articles=articles, prices=prices, lexicon=LEXICON
    )
    assert_same_rows(
        collect_rows(read_pairs(spark, f"{tmp_path}/pairs")),
        query_duckdb_rows(data_dir, load_sql("stream_news_and_prices")),
    )
    state_df = spark.read.load(f"{tmp_path}/state", "statestore")
    assert sorted(row.ticker for row in state_df.select("key.ticker").collect()) == [
        "A",
        "B",
        "C",
        "HOT",
        "UNPRICED",
    ]


def test_hot_ticker_is_preaggregated_to_three_rows_per_day():
    timestamps = [
        parse_datetime("2024-01-03") + timedelta(seconds=n) if n % 2 else None
        for n in range(20_000)
    ]
    events = {
        "ticker": ["HOT"] * 20_000,
        "day": [19725] * 20_000,
        "at": timestamps,
        "id": range(20_000),
    }
    batches = pa.table(events | {"close": [1.0] * 20_000}).to_batches(1000)
    reduced_table = pa.Table.from_batches(
        list(asof_state._reduce_to_days(iter(batches)))
    )
    assert reduced_table.select(["is_bar", "id"]).to_pydict() == {
        "is_bar": [False, True, True],
        "id": [0, 1, 19_999],
    }


def test_events_are_packed_into_one_row_per_ticker():
    timestamps = [
        parse_datetime("2024-01-03") + timedelta(n) if n % 3 else None
        for n in range(600)
    ]
    events = {
        "ticker": ["A", "B"] * 300,
        "day": range(19725, 20325),
        "at": timestamps,
        "id": range(600),
    }
    (packed_batch,) = asof_state._pack_events(
        iter(pa.table(events | {"close": [1.0] * 600}).to_batches(100))
    )
    assert sorted(packed_batch["ticker"].to_pylist()) == ["A", "B"]
    for row in packed_batch.to_pylist():
        event_ids = range("AB".index(row["ticker"]), 600, 2)
        assert sorted(np.frombuffer(row["bars"], asof_state._BAR_DTYPE)["id"]) == [
            n for n in event_ids if n % 3
        ]
        assert sorted(np.frombuffer(row["days"], asof_state._DAY_DTYPE)) == [
            19725 + n for n in event_ids if not n % 3
        ]


def test_micro_batch_writes_same_day_pairs_to_one_file(arrive, tmp_path):
    assert arrive([make_article(id, f"T{id % 20}") for id in range(200)])["new"] == 200
    assert len(get_parquet_mtimes(tmp_path / "pairs" / "period=2024-01")) == 1
