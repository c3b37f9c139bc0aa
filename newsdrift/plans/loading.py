"""Insert and upsert helpers for tables with a unique key, shared by the batch and streaming loads."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from newsdrift.operators.merge import first_per_key, prefilter_by_batch_keys, with_ids
from newsdrift.schemas import CHANGE_TYPE_COLUMN, INSERTED, UPDATED
from newsdrift.scratch import materialize
from newsdrift.sources.key_index import find_index
from newsdrift.sources.layouts import BucketedTable, MonthlyTable
from newsdrift.sources.table import Table


def insert_if_absent(table: Table, candidates: DataFrame, key: Sequence[str]) -> int:
    """Deduplicate by key, keeping the earliest `arrival`, insert the rows with new keys and return their count.

    Spark's fast prefix sort compares only a key's first eight bytes, which nearly all URLs share. A hash is therefore
    prepended to the grouping and join key, unless the table is already bucketed by that key.
    """
    hash_columns = {} if _is_bucketed_by(table, key) else {"_key_hash": F.hash(*key)}
    sort_key = [*hash_columns, *key]
    deduplicated = first_per_key(
        candidates.withColumns(hash_columns), sort_key, "arrival"
    ).drop("arrival")
    batch, existing = _prepare_join(table, deduplicated, key)
    return insert_with_ids(
        table,
        batch.join(existing.withColumns(hash_columns), sort_key, "left_anti"),
        key,
    )


def insert_with_ids(table: Table, rows: DataFrame, key: Sequence[str]) -> int:
    """Assign IDs to the rows, insert them and return their count. Keys must be unique and not yet in the table."""
    n_rows = table.append(with_ids(rows, _max_id_candidates(table), key))
    _update_index(table)
    return n_rows


def filter_new_keys(table: Table, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in the table."""
    batch, existing = _prepare_join(table, batch, key)
    return batch.join(existing, list(key), "left_anti")


def join_existing_rows(table: Table, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join the table's rows with the batch on `key`."""
    batch, existing = _prepare_join(table, batch, key)
    return existing.join(batch, list(key))


def find_upsert_changes(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    stored_columns: Sequence[str],
    replaces: Column,
) -> DataFrame:
    """Return the batch rows that have a new key or satisfy `replaces`, with their change type in `_change`.

    The `stored_columns` of the matching table row are attached as the `stored` struct.
    """
    batch, existing = _prepare_join(table, batch, key)
    is_new = col("stored").isNull()
    return (
        batch.join(
            existing.select(*key, struct(*stored_columns).alias("stored")),
            list(key),
            "left",
        )
        .filter(is_new | replaces)
        .withColumn(CHANGE_TYPE_COLUMN, when(is_new, INSERTED).otherwise(UPDATED))
    )


def upsert_preserving_ids(
    table: Table, changes: DataFrame, key: Sequence[str]
) -> dict[str, int]:
    """Upsert the output of `find_upsert_changes`, preserving existing IDs, and return the insert and update counts."""
    counts = table.merge(
        with_ids(changes, _max_id_candidates(table), key, known_id="stored.id")
    )
    _update_index(table)
    return {change_type: counts[change_type] for change_type in (INSERTED, UPDATED)}


def _prepare_join(
    table: Table, batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the batch and the existing rows it may match, prepared so the join does not shuffle a large table."""
    find_periods = _period_finder(table, key)
    if _is_bucketed_by(table, key):
        batch = materialize(batch)
        existing = table.read_buckets_for(batch)
        return table.in_buckets(batch), (
            table.only_periods(existing, find_periods(batch))
            if find_periods
            else existing
        )
    if not find_periods and not table.is_large:
        return batch, table.read()
    batch = materialize(batch)
    existing = table.read_periods(find_periods(batch)) if find_periods else table.read()
    return batch, (
        prefilter_by_batch_keys(existing, batch, key) if table.is_large else existing
    )


def _is_bucketed_by(table: Table, key: Sequence[str]) -> bool:
    return isinstance(table, BucketedTable) and table.bucket_by == list(key)


def _period_finder(
    table: Table, key: Sequence[str]
) -> Callable[[DataFrame], list[str]] | None:
    """Return a function that finds a batch's candidate partitions from the key's time column or an index, or None."""
    if isinstance(table, MonthlyTable) and table.time in key:
        return table.periods_in
    index = find_index(table)
    return index.periods_for if index and index.key == list(key) else None


def _max_id_candidates(table: Table) -> DataFrame:
    """Return a DataFrame that contains the table's maximum `id`.

    Large or month-partitioned tables record a high-water mark with each load, so the next reads only newer files.
    """
    if not isinstance(table, MonthlyTable) and not table.is_large:
        return table.read()
    high_water_mark = table.notes.get("ids", {"highest": 0, "writes": 0})
    (max_id,) = (
        table.written_after(high_water_mark["writes"])
        .agg(greatest(F.max("id"), lit(high_water_mark["highest"])))
        .first()
    )
    # The metadata is committed with the load's own write, so a load with no new rows still writes nothing.
    table.notes["ids"] = {"highest": max_id, "writes": table.writes}
    return table.spark.range(1).select(lit(max_id).cast("bigint").alias("id"))


def _update_index(table: Table) -> None:
    if index := find_index(table):
        index.update()
