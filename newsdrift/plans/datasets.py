"""Build the returns, sentiment and model datasets from the store.

Each dataset is a folder of plain Parquet with metadata recording its source versions. With `skip_if_current`, a job
whose sources are unchanged leaves the dataset as is and reports `skipped`. The `update_` jobs use this metadata to
identify new source files and process only those. If existing articles were modified, such as by a repair or
retagging, they overwrite the affected partitions, provided both the store and the dataset are partitioned by month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from newsdrift.operators.diagnostics import explain_no_match
from newsdrift.operators.dictionaries import checksum
from newsdrift.operators.merge import diff_rows
from newsdrift.operators.returns import DATASET_ORDER, forward_returns
from newsdrift.operators.sentiment import score_articles
from newsdrift.operators.sentiment_rules import score_with_all_rules
from newsdrift.operators.staleness import StaleRange
from newsdrift.operators.tags import explode_tags
from newsdrift.schemas import (
    CHANGES,
    EMOJI,
    FORWARD_RETURNS,
    IDIOMS,
    LEXICON,
    MODEL,
    RULE_WORDS,
)
from newsdrift.sources.inputs import read_dataset, read_input
from newsdrift.sources.layouts import BucketedTable, MonthlyTable, open_table
from newsdrift.sources.store import (
    article_table,
    price_table,
    returns_table,
    sentiment_table,
)
from newsdrift.sources.table import Table


def build_returns(
    spark: SparkSession, store: str, output: str, skip_if_current: bool = False
) -> dict:
    """Overwrite the returns dataset, sorted by ticker and publication time unless it is partitioned or bucketed.

    If no article has a return, the existing dataset is kept and the counts include `diagnostics` explaining why.
    """
    articles = article_table(spark, store).require()
    prices = price_table(spark, store).require()
    dataset = returns_table(spark, output)
    source_versions = _articles_version(articles) | _prices_version(prices)
    if skip_if_current and _is_current(dataset, source_versions):
        return {"skipped": True}

    order = () if isinstance(dataset, MonthlyTable | BucketedTable) else DATASET_ORDER
    returns_df = forward_returns(
        explode_tags(articles.read(), repeats=True), prices.read(), order=order
    )
    n_rows = dataset.replace(returns_df, unless_empty=True, notes=source_versions)
    counts = {
        "rows": n_rows,
        "missing_time": articles.read().filter(col("published_at").isNull()).count(),
    }
    if n_rows == 0:
        counts["diagnostics"] = [
            row.asDict()
            for row in explain_no_match(articles.read(), prices.read()).collect()
        ]
    return counts


def update_returns(spark: SparkSession, store: str, output: str) -> dict:
    """Incrementally update the returns dataset, computing only the rows that new articles and bars can affect.

    If existing articles were modified, their monthly partitions are `rebuilt` first. Falls back to a full rebuild if
    the dataset is missing or the stale partitions cannot be determined.
    """
    articles = article_table(spark, store).require()
    prices = price_table(spark, store).require()
    dataset = returns_table(spark, output)
    tags = explode_tags(articles.read_partitioned(), repeats=True)
    new_articles = articles.appended_since(dataset.notes.get("articles"))
    if new_articles is not None:
        return merge_price_updates(
            dataset,
            tags,
            prices,
            explode_tags(new_articles, repeats=True),
            _articles_version(articles),
        )
    stale_months = _find_stale_months(dataset, articles)
    if stale_months is None:
        return build_returns(spark, store, output)

    returns_df = forward_returns(
        explode_tags(articles.read_periods(stale_months), repeats=True), prices.read()
    )
    # Keep the recorded prices version, since the new bars have not been applied to the other months yet.
    n_rows = dataset.replace(
        returns_df,
        notes=dataset.notes | _articles_version(articles),
        within=dataset.files_of(stale_months),
    )
    return merge_price_updates(
        dataset, tags, prices, notes=_articles_version(articles)
    ) | {"rebuilt": n_rows}


def merge_price_updates(
    returns: Table,
    tags: DataFrame,
    prices: Table,
    new_tags: DataFrame | None = None,
    notes: dict | None = None,
) -> dict:
    """Recompute the returns affected by bars written since the last update and merge them into `returns`.

    `new_tags` is the subset of `tags` not yet processed, and `notes` is the metadata that marks them as processed.
    """
    source_versions = (notes or {}) | _prices_version(prices)
    if _is_current(returns, source_versions):
        return dict.fromkeys(CHANGES, 0)
    changed_bars = prices.appended_since(returns.notes.get("prices"))
    if changed_bars is None:
        # If no later write explains the change, the table was replaced, so treat every bar as new.
        processed_writes = returns.notes.get("price_writes", 0)
        changed_bars = prices.written_after(
            processed_writes if processed_writes < prices.writes else 0
        )

    bars = prices.read_partitioned()
    stale_range = StaleRange(changed_bars, bars, new_tags)
    affected_tags = stale_range.published_within(tags)
    if new_tags is not None:
        affected_tags = affected_tags.unionByName(
            stale_range.published_outside(new_tags)
        )
    recomputed = forward_returns(affected_tags, stale_range.bars_needed(bars))
    existing = stale_range.published_within(returns.read_partitioned())
    return returns.merge(
        diff_rows(recomputed, existing, returns.key, FORWARD_RETURNS.names),
        notes=source_versions,
    )


def build_sentiment(
    spark: SparkSession,
    store: str,
    lexicon: str,
    output: str,
    rule_words: str | None = None,
    emoji: str | None = None,
    idioms: str | None = None,
    skip_if_current: bool = False,
) -> dict:
    """Overwrite the sentiment dataset, even if the result is empty.

    Passing `rule_words` enables the context rules; `emoji` and `idioms` then optionally override the built-in tables.
    """
    articles = article_table(spark, store).require()
    dataset = sentiment_table(spark, output)
    dictionaries = _read_dictionaries(spark, lexicon, rule_words, emoji, idioms)
    source_versions = {}
    if skip_if_current:
        source_versions = _sentiment_source_versions(articles, dictionaries)
        if _is_current(dataset, source_versions):
            return {"skipped": True}
    return {
        "scored": dataset.replace(
            _compute_sentiment(articles.read(), *dictionaries), notes=source_versions
        )
    }


def update_sentiment(
    spark: SparkSession,
    store: str,
    lexicon: str,
    output: str,
    rule_words: str | None = None,
    emoji: str | None = None,
    idioms: str | None = None,
) -> dict:
    """Append scores for the articles inserted since the sentiment dataset was last written.

    If existing articles were modified, their monthly partitions are rescored. Falls back to a full rebuild if the
    dataset is missing, the stale partitions cannot be determined, or a dictionary has changed.
    """
    articles = article_table(spark, store).require()
    dataset = sentiment_table(spark, output)
    dictionaries = _read_dictionaries(spark, lexicon, rule_words, emoji, idioms)
    source_versions = _sentiment_source_versions(articles, dictionaries)
    new_articles = articles.appended_since(dataset.notes.get("articles"))
    if _is_current(dataset, source_versions):
        return {"scored": 0}
    if dataset.notes.get("dictionaries") == source_versions["dictionaries"]:
        if new_articles is not None:
            return {
                "scored": dataset.append(
                    _compute_sentiment(new_articles, *dictionaries),
                    notes=source_versions,
                )
            }
        if (stale_months := _find_stale_months(dataset, articles)) is not None:
            scores = _compute_sentiment(
                articles.read_periods(stale_months), *dictionaries
            )
            return {
                "scored": dataset.replace(
                    scores, notes=source_versions, within=dataset.files_of(stale_months)
                )
            }
    return {
        "scored": dataset.replace(
            _compute_sentiment(articles.read(), *dictionaries), notes=source_versions
        )
    }


def build_model(
    spark: SparkSession,
    returns: str,
    sentiment: str,
    output: str,
    require: Sequence[str] = ("sentiment", "ret_1d"),
    skip_if_current: bool = False,
) -> dict:
    """Overwrite the model dataset with the returns joined to their articles' sentiment scores.

    Rows with a null in any column listed in `require` are dropped. Nothing is written if an input is missing
    (FileNotFoundError) or lacks `article_id` (ValueError).
    """
    returns_df = read_dataset(spark, returns, ["article_id"])
    scores = read_dataset(spark, sentiment, ["article_id", "sentiment"]).select(
        "article_id", "sentiment"
    )
    fingerprints = [Table(spark, source).fingerprint for source in (returns, sentiment)]
    dataset = open_table(spark, output)
    source_versions = {"datasets": fingerprints, "require": list(require)}
    if skip_if_current and _is_current(dataset, source_versions):
        return {"skipped": True}

    joined = returns_df.join(scores, "article_id")
    observation = Observation()
    complete_rows = joined.observe(observation, count("*").alias("n")).dropna(
        subset=list(require)
    )
    n_written = dataset.replace(complete_rows, notes=source_versions)
    # Spark may lose observed metrics when the result is empty.
    return {
        "kept": n_written,
        "dropped": observation.get["n"] - n_written if n_written else joined.count(),
    }


def update_model(
    spark: SparkSession, returns: str, sentiment: str, output: str
) -> dict:
    """Overwrite only the monthly partitions of the model dataset whose returns or scores have changed.

    Raises ValueError unless all three datasets are partitioned by month. Appended scores alone do not make a
    partition stale. Returns the number of `rows` written.
    """
    dataset = open_table(spark, output, MODEL)
    returns_source = returns_table(spark, returns)
    sentiment_source = sentiment_table(spark, sentiment)
    if not all(
        isinstance(table, MonthlyTable)
        for table in (dataset, returns_source, sentiment_source)
    ):
        raise ValueError(
            "Only datasets that are kept by month can be updated by month; use build_model"
        )
    if returns_source.exists and returns_source.notes.get(
        "articles"
    ) != sentiment_source.notes.get("articles"):
        raise ValueError(
            f"{returns} and {sentiment} were not built from the same articles; update both first"
        )

    source_versions = {
        "months": returns_source.periods,
        "score_months": sentiment_source.periods,
    }
    recorded_versions = dataset.notes
    if _is_current(dataset, source_versions):
        return {"rows": 0}
    if recorded_versions.keys() == source_versions.keys():
        stale_months = sorted(
            {
                *returns_source.changed_since(recorded_versions["months"]),
                *sentiment_source.rewritten_since(recorded_versions["score_months"]),
            }
        )
    else:
        stale_months = sorted({*returns_source.periods, *dataset.periods})
    joined = returns_source.read_periods(stale_months).join(
        sentiment_source.read_periods(stale_months).select("article_id", "sentiment"),
        "article_id",
    )
    complete_rows = joined.dropna(subset=["sentiment", "ret_1d"])
    return {
        "rows": dataset.replace(
            complete_rows, notes=source_versions, within=dataset.files_of(stale_months)
        )
    }


def _is_current(dataset: Table, source_versions: dict) -> bool:
    """Check whether the dataset is up to date. If so, finish any interrupted swap, since no write will follow to do it."""
    if dataset.notes == source_versions:
        dataset.settle()
    return dataset.notes == source_versions


def _read_dictionaries(
    spark: SparkSession, *locations: str | None
) -> list[DataFrame | None]:
    locations_with_schemas = zip(locations, (LEXICON, RULE_WORDS, EMOJI, IDIOMS))
    return [
        read_input(spark, location, schema) if location else None
        for location, schema in locations_with_schemas
    ]


def _compute_sentiment(
    articles: DataFrame, lexicon: DataFrame, *rule_dictionaries: DataFrame | None
) -> DataFrame:
    scored = score_articles(articles, lexicon)
    if rule_dictionaries[0] is None:
        return scored
    return scored.drop("sentiment").join(
        score_with_all_rules(articles, lexicon, *rule_dictionaries), "article_id"
    )


def _sentiment_source_versions(
    articles: Table, dictionaries: Sequence[DataFrame | None]
) -> dict:
    return _articles_version(articles) | {
        "dictionaries": [
            dictionary and checksum(dictionary) for dictionary in dictionaries
        ]
    }


def _articles_version(articles: Table) -> dict:
    month_versions = (
        {"article_months": articles.periods}
        if isinstance(articles, MonthlyTable)
        else {}
    )
    return {"articles": articles.fingerprint} | month_versions


def _find_stale_months(dataset: Table, articles: Table) -> list[str] | None:
    """Return the months whose articles changed since the dataset was written, or None if they cannot be determined."""
    recorded_versions = dataset.notes.get("article_months")
    both_monthly = isinstance(dataset, MonthlyTable) and isinstance(
        articles, MonthlyTable
    )
    return (
        articles.changed_since(recorded_versions)
        if both_monthly and recorded_versions
        else None
    )


def _prices_version(prices: Table) -> dict:
    return {"prices": prices.fingerprint, "price_writes": prices.writes}
