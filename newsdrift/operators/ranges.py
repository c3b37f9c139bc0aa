"""Range partitioning by sort key into numbered ranges of similar size.

`orderBy` recomputes its entire input just to sample it, and does not expose its ranges. Here only the keys are sampled
and the range id is a column, so the rows needed by a join can be shuffled to the task that will also sort them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    floor,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

_ROWS_PER_RANGE = 250_000

# The sample only balances the ranges; no result depends on it.
_SAMPLED_PER_RANGE, _MAX_SAMPLED = 400, 1_000_000


def assign_range_partitions(
    df: DataFrame, sort_columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based `_range` id, ascending by `sort_columns`, and the number of ranges.

    The last sort column must be an id, whose hash is used for sampling. Rows with equal keys share a range.
    """
    key = struct(*sort_columns)
    bounds = _compute_range_bounds(df, sort_columns)
    string_bounds = array(*(struct(*map(lit, bound)) for bound in bounds))
    lower_bounds = string_bounds.cast(
        df.select(array(key)).schema.toNullable()[0].dataType
    )

    # Unroll the binary search into one projection per step: projections use codegen, while array loops are interpreted.
    partitioned = df.withColumns({"_key": key, "_range": lit(0)})
    range_id = col("_range")
    for step in (2**power for power in reversed(range(len(bounds).bit_length()))):
        is_at_or_above_bound = get(lower_bounds, range_id + (step - 1)) <= col("_key")
        partitioned = partitioned.withColumn(
            "_range", range_id + when(is_at_or_above_bound, step).otherwise(0)
        )
    return partitioned.drop("_key"), len(bounds) + 1


def _compute_range_bounds(df: DataFrame, sort_columns: Sequence[str]) -> list[tuple]:
    """Return the lower bounds of all ranges but the first, as strings. Each core gets the same number of ranges."""
    n_rows = df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_rows == 0:
        return []
    n_ranges = n_cores * math.ceil(n_rows / (n_cores * _ROWS_PER_RANGE))
    stride = math.ceil(n_rows / min(n_ranges * _SAMPLED_PER_RANGE, _MAX_SAMPLED))
    sample = df.filter(pmod(xxhash64(sort_columns[-1]), lit(stride)) == 0)
    sorted_keys = sample.agg(
        sort_array(collect_list(struct(*sort_columns))).alias("keys")
    )

    def get_range_id(index: Column) -> Column:
        return floor(index.cast("bigint") * n_ranges / size("keys"))

    lower_bounds = F.filter(
        "keys",
        lambda _, index: (index > 0) & (get_range_id(index) > get_range_id(index - 1)),
    )
    string_bounds = transform(
        lower_bounds,
        lambda bound: struct(*(bound[name].cast("string") for name in sort_columns)),
    )
    return sorted_keys.select(array_distinct(string_bounds)).first()[0]
