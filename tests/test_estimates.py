"""Tests for ranking across partitions and for the accuracy of sketches and samples against exact values."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from newsdrift.operators.distributions import (
    boxes_by_label,
    means_by_label,
    sample_points,
)
from newsdrift.operators.ranks import with_ranks
from newsdrift.queries import analysis, monitoring, views
from newsdrift.schemas import DOUBLE, INT, LONG, build_schema
from tests.support import (
    make_dataframe,
    get_test_data_dir,
    collect_rows,
    query_duckdb_dataframe,
)

GROUP_COLUMNS = ["horizon", "label"]


def test_ranks_are_exact_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    counts = [
        {"group": value % 7 // 5, "value": value, "n": rng.choice([1, 2, 10**6])}
        for value in range(-300, 300)
    ]
    ranked_df = with_ranks(
        make_dataframe(spark, build_schema(group=INT, value=INT, n=LONG), counts),
        ["group"],
        "value",
    )

    expected_pdf = pd.DataFrame(counts)
    grouped_counts = expected_pdf.groupby("group")["n"]
    expected_pdf = expected_pdf.assign(
        n_below=grouped_counts.cumsum() - expected_pdf["n"],
        n_total=grouped_counts.transform("sum"),
    )
    assert collect_rows(ranked_df.orderBy("value")) == expected_pdf.to_dict("records")


def test_null_sentiment_is_neutral_in_box_plots_and_excluded_from_means(spark):
    rows = [{"sentiment": None, "ret_1d": value} for value in (1.0, 2.0, 3.0, 100.0)]
    rows.append({"sentiment": 1.0, "ret_1d": 7.0})
    model_df = make_dataframe(
        spark, build_schema(sentiment=DOUBLE, ret_1d=DOUBLE), rows
    )
    assert sorted(tuple(row) for row in boxes_by_label(model_df).collect()) == [
        (1, "Negative", 0, None, None, None, None, None),
        (1, "Neutral", 4, 1.75, 2.5, 27.25, 1, 27.25),
        (1, "Positive", 1, 7, 7, 7, 7, 7),
    ]
    assert sorted(tuple(row) for row in means_by_label(model_df).collect()) == [
        (1, "Negative", 0, None, None),
        (1, "Neutral", 0, None, None),
        (1, "Positive", 1, 7, None),
    ]


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    grouped_returns = query_duckdb_dataframe(data_dir, "outcomes").groupby(
        GROUP_COLUMNS
    )["forward_return"]
    estimates = collect_rows(analysis.approx_return_quantiles(spark, data_dir))
    assert len(estimates) == 7 * grouped_returns.ngroups
    for row in estimates:
        values = grouped_returns.get_group((row["horizon"], row["label"]))
        rank = len(values) * row["pct"] / 100
        tolerance = 0.001 * len(values) + 1
        assert row["n"] == len(values)
        assert (values < row["estimate"]).sum() <= rank + tolerance
        assert (values <= row["estimate"]).sum() >= rank - tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    articles_pdf = pd.read_parquet(f"{data_dir}/articles.parquet").dropna(
        subset="published_at"
    )
    articles_pdf["title"] = articles_pdf["title"].mask(articles_pdf["title"] == "")
    monthly_pdf = articles_pdf.assign(
        news_month=articles_pdf["published_at"].dt.strftime("%Y-%m")
    )
    tags_pdf = query_duckdb_dataframe(data_dir, "distinct_tags").rename(
        columns={"article_id": "id"}
    )[["id", "ticker"]]
    tagged_pdf = pd.concat([monthly_pdf, articles_pdf.assign(news_month="all")]).merge(
        tags_pdf, "left"
    )
    exact_counts_pdf = tagged_pdf.groupby(["source", "news_month"])[
        ["id", "ticker", "title"]
    ].nunique()

    estimates = collect_rows(monitoring.approx_distinct_coverage(spark, data_dir))
    assert len(estimates) == len(exact_counts_pdf)
    for row in estimates:
        n_articles, n_tickers, n_titles = exact_counts_pdf.loc[
            row["source"], row["news_month"]
        ]
        assert row["n_articles"] == n_articles
        assert (row["approx_tickers"], row["approx_titles"]) == pytest.approx(
            (n_tickers, n_titles), rel=0.05
        )


def test_scatter_sample_has_expected_size_and_is_representative(spark, data_dir):
    population_pdf = query_duckdb_dataframe(data_dir, "outcomes").drop_duplicates()
    sample_pdf = (
        analysis.scatter_sample(spark, data_dir).toPandas().merge(population_pdf)
    )
    assert not sample_pdf.duplicated([*GROUP_COLUMNS, "article_id", "ticker"]).any()
    for key, stratum_pdf in population_pdf.groupby(GROUP_COLUMNS):
        stratum_sample_pdf = sample_pdf.groupby(GROUP_COLUMNS).get_group(key)
        assert sorted(stratum_sample_pdf["draw_no"]) == list(
            range(1, min(len(stratum_pdf), 1000) + 1)
        )
        assert set(stratum_sample_pdf["stratum_size"]) == {len(stratum_pdf)}
        for column in ("sentiment", "forward_return", "published_at"):
            median = stratum_pdf[column].median()
            assert (stratum_sample_pdf[column] <= median).mean() == pytest.approx(
                (stratum_pdf[column] <= median).mean(), abs=0.08
            )


def test_smaller_sample_is_prefix_of_larger_sample_regardless_of_row_order(spark):
    model_df = views.model(spark, get_test_data_dir("sf0.01"), repeats=False)
    large_sample_df = sample_points(model_df, size=10**6)
    small_sample_df = sample_points(model_df.repartition(5), size=20)
    assert sorted(small_sample_df.collect()) == sorted(
        large_sample_df.where(col("draw_no") <= 20).collect()
    )


def test_bootstrap_std_errors_match_analytic_clustered_std_errors(spark, data_dir):
    groups = query_duckdb_dataframe(data_dir, "outcomes").groupby(GROUP_COLUMNS)
    intervals = collect_rows(analysis.bootstrap_mean_intervals(spark, data_dir))
    assert len(intervals) == groups.ngroups
    for row in intervals:
        group_pdf = groups.get_group((row["horizon"], row["label"]))
        mean = group_pdf["forward_return"].mean()
        daily_residual_sums = (
            (group_pdf["forward_return"] - mean)
            .groupby(group_pdf["published_at"].dt.date)
            .sum()
        )
        assert (row["n"], row["n_days"], row["mean_return"]) == (
            len(group_pdf),
            len(daily_residual_sums),
            pytest.approx(mean),
        )
        assert row["ci_low"] < mean < row["ci_high"]
        if row["n_days"] >= 100:
            assert row["std_error"] == pytest.approx(
                np.linalg.norm(daily_residual_sums) / len(group_pdf), rel=0.2
            )
