"""Operators that explode and aggregate the ticker tags stored on articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)

from newsdrift import limits
from newsdrift.functions.tags import is_tagged, split_tags
from newsdrift.functions.times import to_day
from newsdrift.session import get_shuffle_partitions

_TAGS_PER_TASK = 64
_N_SALTS = 32


def explode_tags(articles: DataFrame, repeats: bool = False) -> DataFrame:
    """Explode to one row per article and tag, deduplicating tags unless `repeats` is set.

    Renames `id` to `article_id`, and adds `ticker` (the tag) and `day` (the publication date).
    """
    tags = split_tags("tickers") if repeats else array_distinct(split_tags("tickers"))
    return (
        articles.filter(is_tagged())
        .withColumnRenamed("id", "article_id")
        .select("*", to_day("published_at").alias("day"), explode(tags).alias("ticker"))
    )


def with_in_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Add `in_universe`: whether the row's `ticker` exactly matches a configured ticker.

    If the universe is too large to broadcast, a salted join avoids skew from hot tickers.
    """
    lookup = universe.select("ticker", lit(True).alias("in_universe")).distinct()
    if universe.count() <= limits.MAX_DICTIONARY_ENTRIES:
        joined = df.join(broadcast(lookup), "ticker", "left")
    else:
        replicated = lookup.withColumn("_salt", explode(lit(list(range(_N_SALTS)))))
        salted = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(_N_SALTS)))
        joined = salted.join(replicated, ["ticker", "_salt"], "left")
    return joined.select(
        *df.columns, col("in_universe").isNotNull().alias("in_universe")
    )


def numbered_tags(articles: DataFrame) -> DataFrame:
    """Return each tag with its 1-based position in the article's list and whether it duplicates an earlier tag."""
    tags = (
        articles.filter(is_tagged())
        .select("id", split_tags("tickers").alias("tags"))
        .select("*", posexplode("tags").alias("position", "ticker"))
    )
    tag_no = col("position") + 1
    is_repeat = array_position("tags", col("ticker")) < tag_no
    return tags.select(
        col("id").alias("article_id"),
        tag_no.alias("tag_no"),
        "ticker",
        is_repeat.alias("is_repeat"),
    )


def co_mentions(articles: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and Jaccard similarity for each pair of tickers that share an article.

    Pairs are generated once per distinct tag set rather than per article, with one output row per pair. Large
    sets are split into chunks so that separate tasks can pair each chunk's tags with all subsequent tags.
    """
    tag_sets = (
        articles.filter(col("tickers").contains(","))
        .groupBy(sort_array(array_distinct(split_tags("tickers"))).alias("tags"))
        .agg(count("*").alias("n_articles"))
    )
    n_tags = size("tags")
    chunk_starts = sequence(lit(1), greatest(n_tags, lit(1)), lit(_TAGS_PER_TASK))
    pairs = (
        tag_sets.withColumn("start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(articles.sparkSession), "tags", "start")
        .select(
            "*",
            posexplode(F.slice("tags", "start", _TAGS_PER_TASK)).alias(
                "step", "ticker_a"
            ),
        )
        .withColumn(
            "ticker_b", explode(F.slice("tags", col("start") + col("step") + 1, n_tags))
        )
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("n_articles").alias("n_together"))
    )
    article_counts = explode_tags(articles).groupBy("ticker").count()
    jaccard = col("n_together") / (col("n_a") + col("n_b") - col("n_together"))
    return (
        pairs.join(article_counts.toDF("ticker_a", "n_a"), "ticker_a")
        .join(article_counts.toDF("ticker_b", "n_b"), "ticker_b")
        .select(
            "ticker_a", "ticker_b", "n_together", "n_a", "n_b", jaccard.alias("overlap")
        )
    )
