"""Tests for running ad hoc SQL queries against a store."""

import re

import pytest

from newsdrift import cli
from newsdrift.queries.analysis import sentiment_label_counts
from newsdrift.queries.monitoring import articles_per_source
from newsdrift.queries.tagging import article_tags


def test_cli_runs_ad_hoc_sql(spark, odd_data, capsys):
    cli.main(
        [
            "run-sql",
            f"--store={odd_data}",
            "--sql=SELECT count(*) > 0 AS has_bars FROM prices",
        ],
        spark,
    )
    assert re.search(r"has_bars\W+true", capsys.readouterr().out)
