"""Skew-resistant DataFrame helpers for joins, sampling and ranking."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from newsdrift import limits
from newsdrift.scratch import materialize
from newsdrift.sources import files

# Number of salt buckets per hot key, one per bit of a long. Adaptive query execution can split each one further.
_SALTS = 64
# Number of buckets per group when assigning row numbers.
_RANK_PARTS = 1024


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it is read from a few small files; otherwise return it unchanged."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    has_few_files = 0 < 2 * len(paths) <= cores
    is_small = (
        has_few_files
        and sum(files.size_in_bytes(spark, unquote(path)) for path in paths)
        <= limits.SMALL_TABLE_BYTES
    )
    return df.repartition(cores) if is_small else df


def materialize_compacted(df: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Materialize `df` and coalesce to about `rows_per_task` rows per partition, but not below one partition per core.

    There are far fewer links and candidates than documents, and shuffling many tiny partitions is expensive.
    """
    observation = Observation()
    df = materialize(df.observe(observation, count("*").alias("rows")))
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            observation.get["rows"] // rows_per_task,
        )
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Expects materialized rows of a few numeric fields."""
    return broadcast(keys) if keys.count() <= limits.MAX_BROADCAST_KEYS else keys


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the smallest hashes. `df` must be materialized and deduplicated.

    A hash prefilter passes only about twice that many rows, so the final task avoids merging each partition's top N.
    """
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 1)
    candidates = df.filter(row_hash / 2.0**63 * df.count() < 2 * size + 100)
    return materialize(candidates.orderBy(row_hash).limit(size))


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest `order_col` for each `key`. Rows with a null key are dropped."""
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("rows")).filter("rows > 1").isEmpty():
        return df
    return (
        df.groupBy(key)
        .agg(max_by(struct("*"), struct(order_col)).alias("row"))
        .select("row.*")
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row using a salted join. `having` optionally filters the groups."""
    salted = df.withColumn("_salt", _salt(salt_by))
    groups = salted.groupBy(key).agg(*aggregates, _salt_bitmask())
    return salted.join(
        _explode_salts(groups if having is None else groups.filter(having)),
        [key, "_salt"],
    ).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a skewed `df` to `lookup_df` on a salted key, replicating each lookup row only for the salts its key uses."""
    salted = df.withColumn("_salt", _salt(salt_by))
    lookup_with_salts = lookup_df.join(salted.groupBy(key).agg(_salt_bitmask()), key)
    return salted.join(_explode_salts(lookup_with_salts), [key, "_salt"], how).drop(
        "_salt"
    )


def row_number_in_group(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    output_col: str,
    party: str | None = None,
) -> DataFrame:
    """Assign zero-based row numbers within each group, in a deterministic pseudo-random order based on `order_cols`.

    Each group is split into buckets that are numbered in parallel and then offset by the sizes of earlier buckets.
    If a `party` column is given, rows that share its value are numbered consecutively, so it must not be skewed.
    """
    sort_hash = xxhash64(lit(output_col), *([party] if party else order_cols))
    bucketed = df.withColumn("_part", pmod(sort_hash, lit(_RANK_PARTS)))
    sizes = bucketed.groupBy(key, "_part").agg(count("*").alias("_size"))
    offset = F.sum("_size").over(Window.partitionBy(key).orderBy("_part")) - col(
        "_size"
    )
    local_index = (
        row_number().over(
            Window.partitionBy(key, "_part").orderBy(sort_hash, *order_cols)
        )
        - 1
    )
    with_offsets = bucketed.join(
        sizes.select(key, "_part", offset.alias("_before")), [key, "_part"]
    )
    return with_offsets.withColumn(output_col, col("_before") + local_index).drop(
        "_part", "_before"
    )


def _salt(salt_by: str) -> Column:
    return pmod(F.hash(salt_by), lit(_SALTS))


def _salt_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _explode_salts(groups: DataFrame) -> DataFrame:
    salts = F.filter(
        sequence(lit(0), lit(_SALTS - 1)), lambda salt: bit_get("_salts", salt) == 1
    )
    return groups.withColumn("_salt", explode(salts)).drop("_salts")
