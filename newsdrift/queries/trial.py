"""An isolated scratch store for running jobs without modifying the data directory."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from newsdrift.operators.merge import classify_change
from newsdrift.plans.datasets import build_returns, build_sentiment
from newsdrift.schemas import CHANGE_TYPE_COLUMN, INSERTED, MODEL, UNCHANGED
from newsdrift.scratch import new_scratch_path
from newsdrift.session import run_concurrently
from newsdrift.sources.inputs import load, table_location
from newsdrift.sources.layouts import open_table
from newsdrift.sources.store import article_table, price_table, returns_table

_TABLE_FACTORIES = {"articles": article_table, "prices": price_table}


class ScratchStore:
    """A store in the shared scratch directory, seeded with copies of the given tables from a data directory.

    Jobs that only read from a store need no copies, because they can use the data directory as their store.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *table_names: str):
        self.spark = spark
        self.data_dir = data_dir
        self.store = new_scratch_path(spark, "trial")
        for name in table_names:
            _TABLE_FACTORIES[name](spark, self.store).replace(
                load(spark, data_dir, name)
            )

    def input(self, name: str) -> str:
        """Return the path of an input table in the data directory."""
        return table_location(self.spark, self.data_dir, name)

    def output(self, name: str) -> str:
        """Return an output path under the scratch store's directory."""
        return f"{self.store}/{name}"

    def read(self, name: str, *tracked_cols: str) -> DataFrame:
        """Read a table's current state, with a `_change` column giving each row's change type since seeding.

        A row counts as updated if any of `tracked_cols` differs. The `before` struct holds their original values.
        """
        current_df = _TABLE_FACTORIES[name](self.spark, self.store).read()
        original_df = load(self.spark, self.data_dir, name)
        if not tracked_cols:
            return current_df.withColumn(
                CHANGE_TYPE_COLUMN,
                when(self.is_new(name), INSERTED).otherwise(UNCHANGED),
            )
        joined_df = current_df.join(
            original_df.select("id", struct(*tracked_cols).alias("before")),
            "id",
            "left",
        )
        return joined_df.withColumn(
            CHANGE_TYPE_COLUMN, classify_change(col("before"), struct(*tracked_cols))
        )

    def is_new(self, name: str) -> Column:
        """Return a predicate for inserted rows: those whose `id` exceeds the original table's maximum."""
        return (
            col("id")
            > load(self.spark, self.data_dir, name)
            .agg(zeroifnull(F.max("id")))
            .scalar()
        )

    def read_model(self) -> DataFrame:
        """Read the store's model dataset with `url` in place of `article_id`, flagging newly inserted articles."""
        articles_df = self.read("articles").select(
            col("id").alias("article_id"),
            "url",
            is_inserted_or_updated().alias("is_new"),
        )
        model_df = open_table(self.spark, self.output("model"), MODEL).read()
        return (
            model_df.join(articles_df, "article_id")
            .select("url", *MODEL.names, "is_new")
            .drop("article_id")
        )

    def build_datasets(self) -> None:
        """Build the returns and sentiment datasets from the data directory, writing returns even if it is empty."""
        run_concurrently(
            self.spark,
            partial(build_returns, self.spark, self.data_dir, self.output("returns")),
            partial(
                build_sentiment,
                self.spark,
                self.data_dir,
                self.input("lexicon"),
                self.output("sentiment"),
            ),
        )
        returns = returns_table(self.spark, self.output("returns"))
        if not returns.exists:
            returns.replace(returns.read())


def is_inserted_or_updated() -> Column:
    """Return a predicate for rows inserted or updated in the scratch store."""
    return col(CHANGE_TYPE_COLUMN) != UNCHANGED
