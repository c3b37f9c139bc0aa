"""Tests for creating, updating and refreshing a store, including through the CLI."""

import json
from itertools import islice

import pytest

from newsdrift import cli
from newsdrift.plans.refresh import refresh, refresh_stages
from newsdrift.schemas import STRING, build_schema
from newsdrift.sources.config import read_feeds, read_universe
from newsdrift.sources.inputs import read_dataset, read_export
from newsdrift.sources.store import article_table
from tests.support import (
    make_article,
    assert_same_rows,
    parse_datetime,
    entry,
    make_price_line,
    collect_as_map,
    collect_rows,
    make_rss,
    write_data_dir,
)

OUTPUTS = ("articles", "prices", "returns", "sentiment", "model")


@pytest.mark.parametrize(
    ("title", "is_split"), [('One, "line"', True), ('Two,\n"lines"', False)]
)
def test_csv_export_is_splittable_unless_it_has_multiline_values(
    spark, tmp_path, configure, title, is_split
):
    configure("spark.sql.files.maxPartitionBytes", 1024)
    escaped_title = title.replace('"', '""')
    (tmp_path / "export.csv").write_text(
        "id,title\n" + "".join(f'{n},"{escaped_title}"\n' for n in range(200))
    )
    df = read_export(
        spark, f"{tmp_path}/export.csv", build_schema(id=STRING, title=STRING), ["id"]
    )
    assert sorted(map(tuple, df.collect())) == sorted(
        (str(n), title) for n in range(200)
    )
    assert (df.rdd.getNumPartitions() > 1) == is_split


def test_refresh_resumed_after_each_stage_matches_uninterrupted_run(
    spark, odd_data, tmp_path
):
    baseline_dir = f"{tmp_path}/unbroken"
    resumed_dir = f"{tmp_path}/stopped"
    counts = refresh(spark, odd_data, baseline_dir)
    for n_stages in range(1, len(counts) + 1):
        resumed_counts = dict(
            islice(refresh_stages(spark, odd_data, resumed_dir), n_stages)
        )
    assert resumed_counts == counts

    rerun_counts = refresh(spark, odd_data, resumed_dir)
    assert [rerun_counts[name] for name in ("returns", "sentiment", "model")] == [
        {"skipped": True}
    ] * 3
    assert not any(
        stage.get("inserted") or stage.get("updated") for stage in rerun_counts.values()
    )
    for name in OUTPUTS:
        assert_same_rows(
            *(
                collect_rows(read_dataset(spark, f"{output_dir}/{name}"))
                for output_dir in (resumed_dir, baseline_dir)
            )
        )


def test_refresh_with_different_inputs_does_not_resume_interrupted_run(spark, tmp_path):
    feeds = [{"feed_seq": 1, "name": "Wire", "url": ""}]
    output_dir = f"{tmp_path}/output"
    for day in ("monday", "tuesday"):
        input_dir = write_data_dir(
            tmp_path / day, only_given=True, feeds=feeds, feed_entries=[entry(1, day)]
        )
        assert dict(islice(refresh_stages(spark, input_dir, output_dir), 2))[
            "ingest_entries"
        ] == {"inserted": 1}
    assert set(
        collect_as_map(article_table(spark, output_dir).read(), "url", "id")
    ) == {"monday", "tuesday"}


def test_cli_runs_end_to_end_from_new_inputs_to_report(spark, tmp_path, capsys):
    input_dir = write_data_dir(
        tmp_path / "inputs",
        only_given=True,
        feeds=[{"feed_seq": 1, "name": "Wire", "url": ""}],
        universe=[{"ticker": "A", "aliases": ["Alpha"]}],
        lexicon=[{"token": "good", "valence": 1.0}],
        feed_entries=[entry(1, "story", title="Alpha looks good")],
        price_downloads=[
            make_price_line(1, "2024-01-04", "10"),
            make_price_line(2, "2024-01-05", "15"),
        ],
    )
    output_dir = f"{tmp_path}/output"

    cli.main(["refresh", "--inputs", input_dir, "--output", output_dir], spark)
    assert json.loads(capsys.readouterr().out)["model"] == {"kept": 1, "dropped": 0}
    assert collect_as_map(
        read_dataset(spark, f"{output_dir}/model"), "sentiment", "ret_1d"
    ) == {0.25: 0.5}

    write_data_dir(
        tmp_path / "inputs",
        only_given=True,
        lexicon=[{"token": "good", "valence": 7.0}],
    )
    assert refresh(spark, input_dir, output_dir)["returns"] == {"skipped": True}
    assert collect_as_map(
        read_dataset(spark, f"{output_dir}/model"), "sentiment", "ret_1d"
    ) == {0.875: 0.5}

    cli.main(
        [
            "query",
            "latest_prices_of_ticker",
            "--data-dir",
            output_dir,
            "--ticker",
            "A",
            "--show",
            "1",
        ],
        spark,
    )
    assert "2024-01-05" in capsys.readouterr().out

    cli.main(
        [
            "show-table",
            "--location",
            f"{output_dir}/articles",
            "--save",
            f"{tmp_path}/plain",
        ],
        spark,
    )
    assert collect_as_map(
        spark.read.parquet(f"{tmp_path}/plain"), "url", "tickers"
    ) == {"story": "A"}


def test_refreshed_store_is_independent_of_input_files(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path / "inputs", articles=[make_article(1), make_article(2)]
    )
    output_dir = f"{tmp_path}/output"
    next(refresh_stages(spark, input_dir, output_dir))
    write_data_dir(tmp_path / "inputs", articles=[make_article(3)])
    assert set(
        collect_as_map(article_table(spark, output_dir).read(), "id", "url")
    ) == {1, 2}


def test_cli_computes_negation_aware_scores_from_yaml_xml_and_csv(spark, tmp_path):
    input_files = {
        "feeds.yaml": "rss: [{name: Wire, url: '', folder: wire}]",
        "universe.yaml": "universe: ['ON']\naliases: {'ON': [Onward]}",
        "feed-root/wire/today.xml": make_rss(
            "<title>Onward: not good</title><pubDate>2024-01-04T10:00:00Z</pubDate>"
        ),
        "price-folder/ON.csv": "Date,Open,High,Low,Close,Volume\n2024-01-04,1,1,1,10,1\n2024-01-05,1,1,1,15,1",
    }
    for name, content in input_files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    sentiment_tables = {
        "lexicon": [{"token": "good", "valence": 1.0}],
        "rule_words": [{"word": "not", "kind": "negation"}],
    }
    write_data_dir(tmp_path, only_given=True, **sentiment_tables)

    options = [
        f"--{path.stem.replace('_', '-')}={path}"
        for path in [*tmp_path.iterdir(), tmp_path / "output"]
    ]
    cli.main(["refresh-from-files", *options, "--lookback-days=36500"], spark)
    assert collect_as_map(
        spark.read.parquet(f"{tmp_path}/output/model"), "sentiment", "ret_1d"
    ) == {-0.1877: 0.5}


@pytest.mark.parametrize(
    ("read", "config", "fault"),
    [
        (read_universe, "universe: [A, ON]", "entry 2 of universe must be text"),
        (
            read_universe,
            "universe: [A]\naliases: {A: Apple}",
            "the aliases of A must be a list",
        ),
        (read_feeds, "rss: [{url: x}]", "the name of entry 1 of rss must be text"),
        (read_feeds, "rss: [x]", "entry 1 of rss must be a mapping"),
    ],
)
def test_config_error_identifies_invalid_entry(spark, tmp_path, read, config, fault):
    (tmp_path / "config.yaml").write_text(config)
    with pytest.raises(ValueError, match=fault):
        read(spark, f"{tmp_path}/config.yaml")


@pytest.mark.parametrize(
    "command", [[], ["query"], ["tag-untagged"], ["query", "mean_return_by_label"]]
)
def test_help_is_available(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: newsdrift" in capsys.readouterr().out
