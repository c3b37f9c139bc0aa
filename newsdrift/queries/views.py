"""Shared DataFrames derived from a data directory and used as inputs by many queries."""

from pyspark.sql import DataFrame, SparkSession

from newsdrift.operators.returns import build_model_rows
from newsdrift.operators.sentiment import score_articles
from newsdrift.operators.tags import explode_tags
from newsdrift.sources.inputs import load


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load the given tables from the data directory."""
    return [load(spark, data_dir, name) for name in table_names]


def load_article_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per article and distinct tag."""
    return explode_tags(load(spark, data_dir, "articles"))


def build_scored_tags(
    spark: SparkSession, data_dir: str, repeats: bool = False
) -> DataFrame:
    """Score article sentiment and return one row per scored article and tag."""
    return explode_tags(
        score_articles(*load_tables(spark, data_dir, "articles", "lexicon")), repeats
    )


def model(spark: SparkSession, data_dir: str, repeats: bool = True) -> DataFrame:
    """Build the model dataset rows. If `repeats` is False, each article's tags are deduplicated."""
    return build_model_rows(
        *load_tables(spark, data_dir, "articles", "prices", "lexicon"), repeats
    )
