"""End-to-end refresh pipeline, from raw feeds and prices to the model dataset."""

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import SparkSession

from newsdrift.operators.price_lines import LOOKBACK_DAYS
from newsdrift.plans.datasets import build_model, build_returns, build_sentiment
from newsdrift.plans.ingest import (
    ingest_dialects,
    ingest_documents,
    ingest_entries,
    ingest_folders,
)
from newsdrift.plans.maintenance import create_store
from newsdrift.plans.price_loads import (
    load_csv_files,
    load_downloads,
    load_frames,
    load_vendor_files,
)
from newsdrift.plans.tagging import tag_untagged
from newsdrift.sources import files
from newsdrift.sources.config import read_feeds, read_universe
from newsdrift.sources.inputs import location_if_present, table_location
from newsdrift.sources.store import returns_table

Stages = dict[str, Callable[[], dict]]


def refresh(
    spark: SparkSession,
    inputs: str,
    output: str,
    lookback_days: int = LOOKBACK_DAYS,
    use_body: bool = True,
    rules: bool = False,
) -> dict:
    """Ingest, tag, load prices and rebuild the three datasets from a data folder; return every stage's counts.

    `output` holds the store and the `returns`, `sentiment` and `model` datasets. If the store does not exist, it is
    created and seeded with the `articles` and `prices` in `inputs`, if any. With `rules`, sentiment scoring applies
    context rules, using the `rule_words` input and, if present, `emoji` and `idioms`.
    """
    return dict(refresh_stages(spark, inputs, output, lookback_days, use_body, rules))


def refresh_stages(
    spark: SparkSession,
    inputs: str,
    output: str,
    lookback_days: int = LOOKBACK_DAYS,
    use_body: bool = True,
    rules: bool = False,
) -> Iterator[tuple[str, dict]]:
    """Run `refresh` stage by stage, yielding each stage's name and counts."""
    input_path = partial(table_location, spark, inputs)
    optional_path = partial(location_if_present, spark, inputs)

    def load_if_present(
        job: Callable[..., dict], config_name: str, table_name: str, *options: int
    ) -> dict:
        return (
            job(
                spark, input_path(config_name), input_path(table_name), output, *options
            )
            if optional_path(table_name)
            else {"inserted": 0}
        )

    rule_paths = (
        (input_path("rule_words"), optional_path("emoji"), optional_path("idioms"))
        if rules
        else ()
    )
    stages = {
        "ingest_documents": partial(
            load_if_present, ingest_documents, "feeds", "feed_documents"
        ),
        "ingest_entries": partial(
            load_if_present, ingest_entries, "feeds", "feed_entries"
        ),
        "tag": partial(tag_untagged, spark, input_path("universe"), output, use_body),
        "load_frames": partial(
            load_if_present, load_frames, "universe", "price_frames", lookback_days
        ),
        "load_downloads": partial(
            load_if_present,
            load_downloads,
            "universe",
            "price_downloads",
            lookback_days,
        ),
    } | _dataset_stages(spark, output, input_path("lexicon"), *rule_paths)
    create_store(spark, output, optional_path("articles"), optional_path("prices"))
    yield from _run_stages(
        spark,
        output,
        stages,
        [files.qualify_path(spark, inputs), lookback_days, use_body, rules],
    )


def refresh_from_files(
    spark: SparkSession,
    feeds: str,
    universe: str,
    feed_root: str,
    price_folder: str,
    lexicon: str,
    output: str,
    rule_words: str | None = None,
    emoji: str | None = None,
    idioms: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    use_body: bool = True,
    dialects: bool = False,
    vendor_files: bool = False,
) -> dict:
    """Refresh from two YAML or JSON config files, a folder of XML files per feed, and a folder of CSV price files.

    `output` is as in `refresh`; its store starts empty unless seeded by `create_store`. Passing `rule_words` enables
    the sentiment context rules. With `dialects`, feeds are read by `ingest_dialects`; with `vendor_files`, prices are
    read by `load_vendor_files`. An invalid config entry raises ValueError before anything is written.
    """
    read_feeds(spark, feeds)
    read_universe(spark, universe)
    dictionary_paths = lexicon, rule_words, emoji, idioms
    ingest = ingest_dialects if dialects else ingest_folders
    load_prices = load_vendor_files if vendor_files else load_csv_files
    stages = {
        ingest.__name__: partial(ingest, spark, feeds, feed_root, output),
        "tag": partial(tag_untagged, spark, universe, output, use_body),
        load_prices.__name__: partial(
            load_prices, spark, universe, price_folder, output, lookback_days
        ),
    } | _dataset_stages(spark, output, *dictionary_paths)
    create_store(spark, output)
    run_params = [
        feeds,
        universe,
        feed_root,
        price_folder,
        *dictionary_paths,
        lookback_days,
        use_body,
        *stages,
    ]
    return dict(_run_stages(spark, output, stages, run_params))


def _dataset_stages(
    spark: SparkSession, store: str, lexicon: str, *rule_paths: str | None
) -> Stages:
    returns_path, sentiment_path, model_path = (
        f"{store}/{name}" for name in ("returns", "sentiment", "model")
    )

    def build_model_dataset() -> dict:
        if not returns_table(spark, returns_path).exists:
            return {"kept": 0, "dropped": 0}
        return build_model(
            spark, returns_path, sentiment_path, model_path, skip_if_current=True
        )

    return {
        "returns": partial(
            build_returns, spark, store, returns_path, skip_if_current=True
        ),
        "sentiment": partial(
            build_sentiment,
            spark,
            store,
            lexicon,
            sentiment_path,
            *rule_paths,
            skip_if_current=True,
        ),
        "model": build_model_dataset,
    }


def _run_stages(
    spark: SparkSession, output: str, stages: Stages, run_params: list
) -> Iterator[tuple[str, dict]]:
    """Run the stages, writing a checkpoint after each one completes.

    An interrupted refresh with the same `run_params` resumes after the last checkpoint; files that arrived meanwhile
    wait for the next refresh. A failure between a stage's write and its checkpoint is safe, as stages are idempotent.
    """
    params_hash = hashlib.sha256(json.dumps(run_params).encode()).hexdigest()[:12]
    checkpoint_dir = files.find_last_glob_match(spark, f"{output}/_refreshes/*")
    last_run_number, last_params_hash = (
        checkpoint_dir.rsplit("/", 1)[1].split("-") if checkpoint_dir else (0, None)
    )
    if last_params_hash != params_hash or files.exists(
        spark, f"{checkpoint_dir}/{list(stages)[-1]}.json"
    ):
        checkpoint_dir = (
            f"{output}/_refreshes/{int(last_run_number) + 1:010d}-{params_hash}"
        )
    for name, run_stage in stages.items():
        checkpoint_path = f"{checkpoint_dir}/{name}.json"
        if not files.exists(spark, checkpoint_path):
            files.create_text_file_atomically(
                spark, checkpoint_path, json.dumps(run_stage(), default=str)
            )
        yield name, json.loads(files.read_text(spark, checkpoint_path))
