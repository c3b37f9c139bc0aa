"""Article lookups by URL in a month-partitioned store, using an index for partition pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsdrift.plans.loading import join_existing_rows
from newsdrift.schemas import ARTICLE_KEY, ARTICLES
from newsdrift.sources.key_index import create_index, find_index
from newsdrift.sources.store import article_table

# Each article is a few KB and its index entry is 8 bytes, so this yields index buckets of tens of MB.
ARTICLE_BYTES_PER_BUCKET = 16 * 2**30


def index_urls(spark: SparkSession, store: str, buckets: int = 0) -> dict:
    """Build a URL index for a month-partitioned store. Subsequent loads use and maintain the index.

    With the index, a load scans only the partitions that contain its URLs. The number of `buckets` is fixed at index
    creation and defaults to one per 16 GB of articles, so set it higher if the store will grow substantially.
    Returns the bucket count and the number of articles `indexed` by this run. Raises ValueError if the store is not
    partitioned by month.
    """
    table = article_table(spark, store).require()
    if not buckets:
        index = find_index(table)
        buckets = (
            index.entries.n_buckets
            if index
            else table.size_of(table.file_names) // ARTICLE_BYTES_PER_BUCKET + 1
        )
    return {"indexed": create_index(table, ARTICLE_KEY, buckets), "buckets": buckets}


def find_articles(spark: SparkSession, store: str, urls: Sequence[str]) -> DataFrame:
    """Return stored articles matching `urls`, using the index or bucketing to prune the scan when available."""
    return lookup_articles_by_url(
        spark, store, spark.createDataFrame([(url,) for url in urls], "url string")
    )


def lookup_articles_by_url(
    spark: SparkSession, store: str, urls_df: DataFrame
) -> DataFrame:
    """Return each stored article whose `url` appears in `urls_df` once. The input can be arbitrarily large."""
    keys_df = urls_df.select(*ARTICLE_KEY).dropna().distinct()
    return join_existing_rows(
        article_table(spark, store).require(), keys_df, ARTICLE_KEY
    ).select(*ARTICLES.names)
