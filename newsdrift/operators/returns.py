"""Operators that compute post-publication returns for articles.

The `tags` argument of each operator is the output of `tags.explode_tags`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead, max_by, when

from newsdrift.functions.numbers import is_finite, relative_change
from newsdrift.functions.times import to_day
from newsdrift.operators.asof import join_bars_around, join_asof
from newsdrift.operators.sentiment import score_articles
from newsdrift.operators.tags import explode_tags
from newsdrift.schemas import HORIZONS, RETURNS

# Including the id lets the sort split articles with the same ticker and timestamp across partitions.
DATASET_ORDER = ("ticker", "published_at", "article_id")


def filter_valid_bars(prices: DataFrame) -> DataFrame:
    """Keep bars with a finite close. All other bars are treated as missing."""
    return prices.filter(is_finite("close"))


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return one row per ticker and trading `day`, with the `close` of that day's last valid bar."""
    by_day = filter_valid_bars(prices).groupBy("ticker", to_day("date").alias("day"))
    return by_day.agg(max_by("close", "date").alias("close"))


def forward_returns(
    tags: DataFrame,
    prices: DataFrame,
    fields: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Compute returns from the last close known at the start of the publication day to the first close N days later.

    Horizons are in calendar days, so several can resolve to the same bar over a weekend. A return is null until its
    bar is available. Rows with a missing or zero base close, or with no later bar, are dropped. The matched bars are
    kept as `before` and `after_N`, including any extra `fields`. See `join_bars_around` for `order`.
    """
    joined = join_bars_around(
        tags, filter_valid_bars(prices), HORIZONS, ["close", *fields], order
    )
    return joined.filter(has_returns()).withColumns(return_columns())


def has_returns() -> Column:
    """Check whether at least one return can be computed from a row's joined bars."""
    return (col("before.close") != 0) & col(f"after_{min(HORIZONS)}").isNotNull()


def return_columns() -> dict[str, Column]:
    """Build the date and return columns from a row's joined bars."""
    dates = {f"p{days}_date": col(f"after_{days}.date") for days in HORIZONS}
    returns = {
        f"ret_{n}d": relative_change(col("before.close"), col(f"after_{n}.close"))
        for n in HORIZONS
    }
    return {"p0_date": col("before.date")} | dates | returns


def returns_dataset(
    articles: DataFrame, prices: DataFrame, limit: int | None = None
) -> DataFrame:
    """Compute forward returns for every listed tag, ordered by ticker and publication time on write or collect.

    Pass `limit` to get only the first rows. Calling `.limit()` on the result may return arbitrary rows.
    """
    tags = explode_tags(articles, repeats=True)
    if limit is None:
        return forward_returns(tags, prices, order=DATASET_ORDER).select(*RETURNS.names)
    return (
        forward_returns(tags, prices)
        .select(*RETURNS.names)
        .orderBy(*DATASET_ORDER)
        .limit(limit)
    )


def build_model_rows(
    articles: DataFrame, prices: DataFrame, lexicon: DataFrame, repeats: bool = True
) -> DataFrame:
    """Build the model dataset (forward returns and article sentiment) directly from the stores.

    Scoring articles before exploding their tags avoids joining the persisted returns and sentiment datasets.
    """
    return forward_returns(
        explode_tags(score_articles(articles, lexicon), repeats), prices
    )


def closes_around(tags: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the previous and next close to every tag row, plus an `outcome` status that identifies missing data."""
    outcome = (
        when(col("day").isNull(), "no_time")
        .when(col("before").isNull() & col("after_0").isNull(), "no_prices")
        .when(col("before").isNull(), "no_earlier_close")
        .when(col("before.close") == 0, "zero_base")
        .when(col("after_1").isNull(), "no_later_close")
        .otherwise("ok")
    )
    return join_bars_around(tags, filter_valid_bars(prices), offsets=(0, 1)).select(
        *tags.columns,
        col("before.date").alias("p0_date"),
        col("before.close").alias("p0_close"),
        col("after_1.date").alias("p1_date"),
        col("after_1.close").alias("p1_close"),
        outcome.alias("outcome"),
    )


def returns_from_next_open(tags: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute tradable returns, entering at the first open after the publication day.

    `gap_return` is the move before that open, which close-to-close returns include but a trader cannot capture.
    """
    next_open = col("after_1.open")
    entry_price = col("entry_open")
    return (
        forward_returns(tags, prices, fields=["open"])
        .withColumn(
            "entry_open", when(is_finite(next_open) & (next_open != 0), next_open)
        )
        .select(
            "article_id",
            "ticker",
            col("p1_date").alias("entry_date"),
            entry_price,
            relative_change(col("before.close"), entry_price).alias("gap_return"),
            *(
                relative_change(entry_price, col(f"after_{n}.close")).alias(
                    f"open_ret_{n}d"
                )
                for n in HORIZONS
            ),
        )
    )


def returns_from_adjusted_closes(tags: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute split- and dividend-adjusted returns over the same bars as `forward_returns`."""

    def adj_close(bar: str) -> Column:
        return when(is_finite(f"{bar}.adj_close"), col(f"{bar}.adj_close"))

    returns = [
        relative_change(adj_close("before"), adj_close(f"after_{n}")).alias(
            f"adj_ret_{n}d"
        )
        for n in HORIZONS
    ]
    return (
        forward_returns(tags, prices, fields=["adj_close"])
        .select("article_id", "ticker", "ret_1d", *returns)
        .withColumn("direction_differs", (col("ret_1d") > 0) != (col("adj_ret_1d") > 0))
    )


def returns_over_trading_days(tags: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute returns over N of the ticker's trading days, from the last one on or before the publication day."""
    window = Window.partitionBy("ticker").orderBy("day")
    returns = {
        f"ret_{n}t": relative_change(col("close"), lead("close", n).over(window))
        for n in HORIZONS
    }
    return (
        join_asof(tags, daily_closes(prices).withColumns(returns).drop("close"))
        .select("article_id", "ticker", "latest.*")
        .withColumnRenamed("day", "base_day")
        .filter(col(f"ret_{min(HORIZONS)}t").isNotNull())
    )
