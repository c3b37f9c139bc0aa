"""Tests for crash-safe writes of plain Parquet and for the dataset readers."""

from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, raise_error, when
from newsdrift.schemas import CHANGE_TYPE_COLUMN, DOUBLE, LONG, STRING, build_schema
from newsdrift.sources import files
from newsdrift.sources.inputs import read_dataset
from newsdrift.sources.layouts import (
    declare_monthly_partitioning,
    declare_bucketing,
    open_table,
)
from newsdrift.sources.table import Table
from tests.support import make_dataframe, collect_as_map, get_query_plan, write_rows

SCHEMA = build_schema(id=LONG, name=STRING)


@pytest.fixture
def named(spark):
    return lambda names_by_id: make_dataframe(
        spark, SCHEMA, [{"id": id, "name": name} for id, name in names_by_id.items()]
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, named) -> Table:
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["id"])
    table.replace(named({1: "a", 2: "b"}))
    table.append(named({3: "c"}))
    return table


def read_and_verify_rows(table: Table) -> dict:
    """Return the table as an id-to-name dict, asserting that the plain Spark and pandas Parquet readers agree."""
    names_by_id = collect_as_map(table.spark.read.parquet(table.location), "id", "name")
    assert sorted(
        pd.read_parquet(table.location)[["id", "name"]].values.tolist()
    ) == sorted(map(list, names_by_id.items()))
    return names_by_id


def test_merge_applies_all_change_types_and_reads_need_no_join(spark, table):
    changes = [
        (1, "x", "updated"),
        (2, None, "deleted"),
        (3, "y", "unchanged"),
        (4, "d", "inserted"),
    ]
    counts = table.merge(
        spark.createDataFrame(
            changes, build_schema(SCHEMA, **{CHANGE_TYPE_COLUMN: STRING})
        )
    )

    assert counts == {"inserted": 1, "updated": 1, "deleted": 1, "unchanged": 1}
    assert read_and_verify_rows(table) == {1: "x", 3: "c", 4: "d"}
    assert spark.read.parquet(table.location, mergeSchema=True).schema == SCHEMA
    assert "Join" not in get_query_plan(table.read())


def test_last_write_wins_per_key(table, named):
    table.update(named({1: "x"}))
    table.merge(named({2: None}).withColumn(CHANGE_TYPE_COLUMN, lit("deleted")))
    table.append(named({2: "back"}))
    table.update(named({1: "y"}))
    assert read_and_verify_rows(table) == {1: "y", 2: "back", 3: "c"}


def test_update_rewrites_only_affected_files(table, named):
    files_before = table.file_names
    writes_before = table.writes
    table.update(named({3: "x"}))
    assert set(files_before) - set(table.file_names) == {files_before[1]}
    assert collect_as_map(table.written_after(writes_before), "id", "name") == {3: "x"}


def test_file_rewrite_preserves_columns_missing_from_writer_schema(spark, table, named):
    extended_table = Table(spark, table.location, build_schema(SCHEMA, mark=LONG))
    extended_table.append(named({4: "d", 5: "e"}).withColumn("mark", col("id")))
    Table(spark, table.location, SCHEMA, ["id"]).update(named({1: "x", 4: "y"}))
    assert collect_as_map(extended_table.read().dropna(), "id", "mark") == {5: 5}


def test_write_or_validation_failure_leaves_table_unchanged(spark, table, named):
    failing_expr = when(col("id") < 90, "new").otherwise(raise_error("stopped midway"))
    with pytest.raises(PySparkException, match="stopped midway"):
        table.replace(
            spark.range(100, numPartitions=4).withColumn("name", failing_expr)
        )
    with pytest.raises(ZeroDivisionError):
        table.replace(named({}), check=lambda written_df: 1 / written_df.count())
    assert read_and_verify_rows(table) == {1: "a", 2: "b", 3: "c"}


@pytest.mark.parametrize("moves", range(1, 9))
def test_interrupted_swap_reads_as_committed_and_recovers_only_on_write(
    spark, tmp_path, table, named, moves
):
    original_move = files.move
    allowed_moves = iter(range(moves))

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_interrupt)
        table.merge(
            named({1: "x"}).withColumn(CHANGE_TYPE_COLUMN, lit("updated")),
            notes={"progress": 7},
        )
    paths = sorted(tmp_path.rglob("*"))
    expected = {1: "x", 2: "b", 3: "c"}
    reopened = Table(spark, table.location)
    assert (collect_as_map(reopened.read(), "id", "name"), reopened.notes) == (
        expected,
        {"progress": 7},
    )
    assert collect_as_map(read_dataset(spark, table.location), "id", "name") == expected
    assert sorted(tmp_path.rglob("*")) == paths

    consistent_snapshots = {1: {1: "a", 2: "b", 3: "c"}, 8: expected}
    assert Path(table.location, "_SUCCESS").exists() == (moves in consistent_snapshots)
    assert (
        moves not in consistent_snapshots
        or read_and_verify_rows(table) == consistent_snapshots[moves]
    )

    fingerprint = reopened.fingerprint
    reopened.append(named({}))
    assert (read_and_verify_rows(reopened), reopened.fingerprint) == (
        expected,
        fingerprint,
    )
    assert Path(table.location, "_SUCCESS").exists()


def test_empty_write_leaves_files_unchanged(table, named):
    fingerprint = table.fingerprint
    assert (
        table.append(named({}))
        == table.update(named({}))
        == table.replace(named({}), unless_empty=True)
        == 0
    )
    assert (
        Table(table.spark, table.location).fingerprint,
        len(read_and_verify_rows(table)),
    ) == (fingerprint, 3)


def test_partially_written_dataset_is_treated_as_missing_and_can_be_replaced(
    spark, tmp_path, named
):
    for orphan_file in ("part-0.parquet", "_temporary/0/part-1.parquet"):
        write_rows(tmp_path / "dataset" / orphan_file, SCHEMA, [{"id": 1}])
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, f"{tmp_path}/dataset")
    Table(spark, f"{tmp_path}/dataset").replace(named({2: "b"}))
    assert collect_as_map(read_dataset(spark, f"{tmp_path}/dataset"), "id", "name") == {
        2: "b"
    }


def test_single_file_dataset_reads_nan_as_null_and_is_read_only(spark, tmp_path, named):
    file_path = write_rows(
        tmp_path / "plain.parquet",
        build_schema(id=LONG, ret_1d=DOUBLE),
        [{"id": 1, "ret_1d": float("nan")}],
    )
    assert collect_as_map(read_dataset(spark, file_path), "id", "ret_1d") == {1: None}
    with pytest.raises(NotADirectoryError):
        Table(spark, file_path).replace(named({}))


def test_strings_compress_better_than_default_parquet_write(spark, tmp_path):
    urls_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "concat('https://news.example/', md5(string(id))) AS url"
    )
    urls_df.write.parquet(f"{tmp_path}/plain")
    baseline_table = Table(spark, f"{tmp_path}/plain")
    table = Table(spark, f"{tmp_path}/table")
    assert (
        table.replace(urls_df) == 20_000 and table.read().exceptAll(urls_df).isEmpty()
    )
    assert table.size_of(table.file_names) < 0.75 * baseline_table.size_of(
        baseline_table.file_names
    )


def test_large_update_broadcasts_row_bitmap_instead_of_keys(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["id"])
    original_broadcast = broadcast
    broadcast_counts = []
    table.replace(spark.range(0, 384_000, 1, 3).withColumn("name", lit("old")))
    last_file = table.file_names[-1]
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_counts.append(df.count()) or original_broadcast(df),
    )

    assert (
        table.update(spark.range(0, 256_000, 2).withColumn("name", lit("new")))
        == 128_000
    )
    assert broadcast_counts == [256_000 // 64] and last_file in table.file_names
    assert collect_as_map(table.read(), "id", "name") == {
        n: "old" if n % 2 or n >= 256_000 else "new" for n in range(384_000)
    }


@pytest.mark.parametrize(
    "layout, max_words", [("plain", 0), ("monthly", 1000), ("bucketed", 1000)]
)
def test_merge_by_row_position_affects_only_matching_keys(
    spark, tmp_path, monkeypatch, layout, max_words
):
    monkeypatch.setattr("newsdrift.sources.table.MAX_BROADCAST_REVISIONS", 0)
    monkeypatch.setattr("newsdrift.sources.table.MAX_BROADCAST_KEYS", max_words)
    location = str(tmp_path / "my table")
    day_expr = "date'2024-01-01' + int(id % 50) AS day"
    if layout == "monthly":
        declare_monthly_partitioning(spark, location, "day")
    if layout == "bucketed":
        declare_bucketing(spark, location, ["id"], 2)
    initial_df = spark.range(0, 400, 1, 2).selectExpr(
        "nullif(id % 200, 7) AS id", "'old' AS name", day_expr, "id AS undeclared"
    )
    open_table(spark, location).replace(initial_df)

    table = open_table(spark, location, initial_df.drop("undeclared").schema, ["id"])
    change_type_expr = f"if(id % 2 = 0, 'updated', 'deleted') AS {CHANGE_TYPE_COLUMN}"
    table.merge(
        spark.range(0, 200, 3).selectExpr(
            "id", "'new' AS name", day_expr, change_type_expr
        )
    )
    unchanged_rows = [
        (row.id, "old", row.undeclared)
        for row in initial_df.collect()
        if row.id is None or row.id % 3
    ]
    actual_rows = (
        table.read_files(table.file_names, undeclared=True)
        .select("id", "name", "undeclared")
        .collect()
    )
    assert Counter(map(tuple, actual_rows)) == Counter(
        unchanged_rows + [(id, "new", None) for id in range(0, 200, 6)]
    )
