"""Test helpers for building small tables and comparing results against DuckDB."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsdrift.queries.catalog import load_sql
from newsdrift.schemas import TABLES
from newsdrift.sources.table import Table


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_datetime(value: str | None) -> datetime | None:
    return value and datetime.fromisoformat(value)


def make_article(
    article_id: int,
    tickers: str | None = "A",
    published: str | None = "2024-01-03 10:00",
    **overrides,
) -> dict:
    defaults = {"source": "Wire", "url": f"https://news.example/{article_id}"}
    return (
        {
            "id": article_id,
            "tickers": tickers,
            "published_at": parse_datetime(published),
        }
        | defaults
        | overrides
    )


def make_bars(
    closes: dict[str, float], ticker: str = "A", first_id: int = 1, **overrides
) -> list[dict]:
    return [
        {"id": bar_id, "ticker": ticker, "date": parse_datetime(date), "volume": 100}
        | dict.fromkeys(["open", "high", "low", "adj_close", "close"], float(close))
        | overrides
        for bar_id, (date, close) in enumerate(closes.items(), first_id)
    ]


def entry(
    poll_id: int, link: str | None, fetched: str = "2024-01-04 06:00", **overrides
) -> dict:
    return {
        "poll_id": poll_id,
        "feed_seq": 1,
        "entry_seq": 1,
        "fetched_at": parse_datetime(fetched),
        "link": link,
    } | overrides


def make_feed_document(
    document_id: int,
    body: str | None,
    fetched: str = "2024-01-04 06:00",
    feed_seq: int = 1,
) -> dict:
    return {
        "document_id": document_id,
        "feed_seq": feed_seq,
        "fetched_at": parse_datetime(fetched),
        "body": body,
    }


def make_price_line(
    line_no: int,
    date: str | None,
    close: str | None = "10",
    fetched: str = "2024-02-01",
    **overrides,
) -> dict:
    values = dict.fromkeys(["open", "high", "low"], "10") | {
        "date": date,
        "close": close,
        "volume": "100",
    }
    return (
        {
            "download_id": 1,
            "line_no": line_no,
            "ticker": "A",
            "fetched_at": parse_datetime(fetched),
        }
        | values
        | overrides
    )


def make_rss(*items: str) -> str:
    return (
        "<rss><channel><title>Wire</title>"
        + "".join(f"<item>{item}</item>" for item in items)
        + "</channel></rss>"
    )


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_data_dir(folder: Path, only_given: bool = False, **tables: list[dict]) -> str:
    """Write the given tables to a data directory. Other tables are written empty, or skipped if `only_given` is set."""
    for name in tables if only_given else TABLES:
        write_rows(folder / f"{name}.parquet", TABLES[name], tables.get(name, []))
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = collect_rows(df.select(key_col, value_col))
    values_by_key = {row[key_col]: row[value_col] for row in rows}
    assert len(values_by_key) == len(rows), f"{key_col} is not unique"
    return values_by_key


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_parquet_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of each Parquet file under `folder`, keyed by relative path."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in Path(folder).rglob("*.parquet")
    }


@contextmanager
def stopped_after_committing(table_name: str) -> Iterator[None]:
    """Inject and expect a job failure after a write to the table commits, but before any of its files are in place."""
    original_publish = Table._publish

    def publish_then_fail(table: Table, *args) -> None:
        original_publish(table, *args)
        if table.location.endswith(f"/{table_name}"):
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_publish", publish_then_fail)
        yield


def query_duckdb_rows(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def query_duckdb_dataframe(data_dir: str, query_name: str) -> pd.DataFrame:
    return pd.DataFrame(query_duckdb_rows(data_dir, load_sql(query_name)))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row}, expected {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
