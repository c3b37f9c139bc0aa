"""Tests for query plan properties that affect scalability on a cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, spark_partition_id

from newsdrift.operators.linking import with_mentioned_tickers
from newsdrift.operators.merge import prefilter_by_batch_keys, with_ids
from newsdrift.operators.returns import (
    DATASET_ORDER,
    forward_returns,
    returns_dataset,
    returns_over_trading_days,
)
from newsdrift.operators.sentiment import score_articles
from newsdrift.operators.staleness import StaleRange
from newsdrift.operators.tags import co_mentions, explode_tags
from newsdrift.plans.datasets import build_returns
from newsdrift.plans.loading import insert_if_absent
from newsdrift.queries.catalog import all_queries
from newsdrift.queries.views import load_tables
from newsdrift.schemas import ARTICLES, PRICES, RETURNS
from newsdrift.scratch import get_scratch_root
from newsdrift.sources.table import Table
from tests.support import (
    make_article,
    make_bars,
    make_dataframe,
    collect_as_map,
    get_query_plan,
    collect_rows,
    write_data_dir,
)

# Expected number of Python UDF passes over the text (ArrowEvalPython nodes) in each query plan.
PYTHON_PASSES = {
    "parse_feed_documents": 1,
    "ticker_mentions": 1,
    "phrase_hit_audit": 1,
    "sentiment_with_rules": 1,
    "daily_ticker_sentiment": 1,
    "sentiment_price_panel": 1,
    "mean_return_by_label": 1,
    "fit_line_points": 1,
    "correlation_by_ticker": 1,
    "sentiment_roc_curve": 1,
    "sentiment_auc_accuracy": 1,
    "event_study_by_label": 1,
    "sentiment_backtest": 1,
    "lexicon_word_returns": 1,
    "closes_around_articles": 0,
    "price_load_report": 0,
    "price_gaps": 0,
    "store_integrity_report": 0,
    "no_match_diagnostics": 0,
}


@pytest.mark.parametrize("name", PYTHON_PASSES)
def test_plan_has_expected_udf_passes_and_only_equi_joins(spark, odd_data, name):
    plan = get_query_plan(all_queries()[name](spark, odd_data))
    assert plan.count("ArrowEvalPython") == PYTHON_PASSES[name]
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_tagging_and_scoring_avoid_shuffles_and_scoring_prunes_text_column(
    spark, odd_data
):
    articles, universe, lexicon = load_tables(
        spark, odd_data, "articles", "universe", "lexicon"
    )
    scoring_plan = get_query_plan(
        score_articles(articles, lexicon).select("article_id", "sentiment")
    )
    assert "Exchange" not in scoring_plan + get_query_plan(
        with_mentioned_tickers(articles, universe)
    )
    assert "text#" not in scoring_plan


@pytest.mark.parametrize("returns", [forward_returns, returns_over_trading_days])
def test_skewed_ticker_day_is_distributed_across_partitions(spark, configure, returns):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    tags = explode_tags(
        make_dataframe(spark, ARTICLES, [make_article(i) for i in range(4000)])
    )
    joined = returns(
        tags,
        make_dataframe(spark, PRICES, make_bars({"2024-01-03": 10, "2024-01-04": 11})),
    )
    partition_sizes = collect_as_map(
        joined.groupBy(spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert sum(partition_sizes.values()) == 4000
    assert max(partition_sizes.values()) < 1000


def test_build_returns_has_no_shuffle_between_join_and_sort(
    spark, tmp_path, monkeypatch
):
    articles = [make_article(i, title="News") for i in range(100)]
    store = write_data_dir(
        tmp_path,
        articles=articles,
        prices=make_bars({"2024-01-03": 10, "2024-01-04": 11}),
    )
    original_save, plans = Table._save, []
    monkeypatch.setattr(
        Table,
        "_save",
        lambda table, df, path: plans.append(get_query_plan(df))
        or original_save(table, df, path),
    )
    assert build_returns(spark, store, f"{tmp_path}/returns")["rows"] == 100
    after_join, before_join = plans[0].split("Join")
    assert "Sort" in after_join and "Exchange" not in after_join
    assert not re.search("hashpartitioning.*_range", before_join)


@pytest.mark.parametrize("adaptive", [True, False])
def test_range_partitioning_splits_skewed_day_and_preserves_rows_and_order(
    spark, configure, monkeypatch, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    monkeypatch.setattr("newsdrift.operators.ranges._ROWS_PER_RANGE", 100)
    monkeypatch.setattr("newsdrift.operators.ranges._SAMPLED_PER_RANGE", 30)
    timestamps = [
        None,
        "0001-01-01",
        "2024-01-03 09:00:00.000001",
        "2024-01-04",
        "2024-03-10 02:30",
        "9999-12-31",
    ]
    skewed_articles = [make_article(i) for i in range(1200)]
    other_articles = [
        make_article(-i, "É,a,A,a,B", timestamps[i % 6]) for i in range(1, 181)
    ]
    closes = {"2024-01-03": 10, "2024-01-04": 11, "2024-01-08": 12, "2024-03-11": 13}
    articles = make_dataframe(spark, ARTICLES, skewed_articles + other_articles)
    prices = make_dataframe(
        spark,
        PRICES,
        make_bars(closes) + make_bars(closes, "a", 11) + make_bars(closes, "É", 21),
    )

    actual = collect_rows(
        returns_dataset(articles, prices).withColumn("task", spark_partition_id())
    )
    partition_sizes = Counter(row.pop("task") for row in actual)
    expected = (
        forward_returns(explode_tags(articles, repeats=True), prices)
        .select(*RETURNS.names)
        .orderBy(*DATASET_ORDER)
    )
    assert actual == collect_rows(expected) and len(actual) == 1560
    assert max(partition_sizes.values()) < 200
    assert collect_rows(returns_dataset(articles, prices, limit=7)) == actual[:7]


def test_insert_if_absent_sorts_by_url_hash_and_handles_collisions(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    urls = spark.range(300_000).selectExpr(
        "concat('https://news.example/', md5(string(id))) AS url"
    )
    collisions = (
        urls.groupBy(F.hash("url"))
        .agg(collect_list("url").alias("urls"))
        .filter("size(urls) = 2")
    )
    existing_url, *new_urls = [url for row in collisions.take(2) for url in row.urls]
    table = Table(spark, f"{tmp_path}/articles", ARTICLES, ["id"])
    table.replace(make_dataframe(spark, ARTICLES, [make_article(1, url=existing_url)]))

    original_save, plans = Table._save, []
    monkeypatch.setattr(
        Table,
        "_save",
        lambda table, df, path: plans.append(get_query_plan(df))
        or original_save(table, df, path),
    )
    batch = make_dataframe(
        spark,
        ARTICLES,
        [
            make_article(i, url=url)
            for i, url in enumerate([existing_url, *new_urls] * 2)
        ],
    )
    assert (
        insert_if_absent(table, batch.withColumnRenamed("id", "arrival"), ["url"]) == 3
    )
    assert set(collect_as_map(table.read(), "url", "id")) == {existing_url, *new_urls}
    assert "SortMergeJoin" in plans[0] and "Sort [url" not in plans[0]


def test_new_ids_are_unused_nearly_dense_and_independent_of_partitioning(spark):
    batch = spark.range(20_000).select(col("id").cast("string").alias("url"))
    existing = spark.range(500)
    ids = collect_as_map(with_ids(batch, existing, ["url"]), "id", "url")
    assert 500 <= min(ids) and max(ids) < 500 + 1.5 * len(ids)
    assert (
        collect_as_map(with_ids(batch.repartition(3), existing, ["url"]), "id", "url")
        == ids
    )


def test_prefilter_applies_only_when_batch_is_broadcastable(spark):
    existing = spark.range(100)
    batch = spark.range(98, 103)
    assert prefilter_by_batch_keys(existing, batch, ["id"], max_keys=5).count() == 2
    assert prefilter_by_batch_keys(existing, batch, ["id"], max_keys=4) is existing


def test_prefilter_has_bounded_broadcast_size_and_no_false_negatives(
    spark, monkeypatch
):
    original_broadcast = broadcast
    broadcast_row_counts = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    filtered = prefilter_by_batch_keys(
        spark.range(4_000_000), spark.range(2_000_000), ["id"]
    )
    n_matched, n_false_positives = filtered.selectExpr(
        "count_if(id < 2000000)", "count_if(id >= 2000000)"
    ).first()
    assert n_matched == 2_000_000 and n_false_positives < 40_000
    assert sum(broadcast_row_counts) <= 2**19


def test_co_mentions_emits_each_pair_once_for_long_tag_lists(spark):
    tickers = ",".join(f"T{i}" for i in range(200))
    pairs = co_mentions(
        make_dataframe(
            spark, ARTICLES, [make_article(1, tickers), make_article(2, tickers)]
        )
    )
    assert collect_as_map(
        pairs.filter("ticker_a < ticker_b").groupBy("n_together").count(),
        "n_together",
        "count",
    ) == {2: 19_900}


def test_scratch_root_uses_checkpoint_dir_or_falls_back_to_warehouse():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_scratch_root(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert (
        get_scratch_root(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///warehouse/_checkpoints"
    )


def test_incremental_returns_update_pushes_down_date_filters(
    spark, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    closes = {
        f"2024-{month:02d}-{day:02d}": 10
        for month in range(1, 7)
        for day in (1, 10, 20)
    }
    articles, prices = load_tables(
        spark, write_data_dir(tmp_path, prices=make_bars(closes)), "articles", "prices"
    )
    stale_range = StaleRange(
        make_dataframe(spark, PRICES, make_bars({"2024-06-25": 11})), prices
    )
    assert "GreaterThanOrEqual(published_at,2024-06-16T00:00)" in get_query_plan(
        stale_range.published_within(explode_tags(articles))
    )
    assert "GreaterThanOrEqual(date,2024-06-10T00:00)" in get_query_plan(
        stale_range.bars_needed(prices)
    )
