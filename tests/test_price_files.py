"""Tests for CSV parsing, vendor price files and quarantining. All files, valid or malformed, are synthetic."""

import csv
import io
import random
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id
from newsdrift.plans.quarantine import screen_price_files
from newsdrift.schemas import UNIVERSE
from newsdrift.sources.csv_records import read_csv_files
from newsdrift.sources.inputs import read_dataset
from newsdrift.sources.price_csv import read_price_csv
from tests.support import parse_datetime, collect_as_map, write_rows


@pytest.fixture
def universe(tmp_path) -> str:
    return write_rows(
        tmp_path / "universe.parquet",
        UNIVERSE,
        [{"ticker": ticker} for ticker in ("A", "B", "^C/+")],
    )


def write_price_files(base_dir: Path, file_contents: dict[str, str]) -> str:
    for name, content in file_contents.items():
        (base_dir / "csv" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "csv" / name).write_bytes(content.encode())
    return f"{base_dir}/csv"


def test_csv_writer_output_round_trips(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 512)
    rng = random.Random(1)
    rows_by_file = {}
    file_contents = {}
    alphabets = {
        "plain.csv": 'aé, "',
        "in/lines.csv": 'a,"\r\n',
        "_hidden.csv": "a,",
        "12:00.csv": 'a"',
    }
    for name, alphabet in alphabets.items():
        rows_by_file[name] = [
            ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
            for _ in range(200)
        ]
        csv.writer(buffer := io.StringIO()).writerows(rows_by_file[name])
        file_contents[name] = buffer.getvalue()

    extra_files = {"empty.csv": "", "notes.txt": "a", "_temporary/0/part.csv": "a"}
    files, records = read_csv_files(
        spark, write_price_files(tmp_path, file_contents | extra_files)
    )
    assert files.count() == 5
    for name, rows in rows_by_file.items():
        file_records = records.join(
            files.where(col("path").endswith(f"/{name}")), "file_id"
        )
        assert collect_as_map(file_records, "record_no", "cells") == dict(
            enumerate(rows, 1)
        )


def test_large_price_file_is_split_across_partitions_and_preserves_line_order(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2**15)
    header = f"Date,Open,High,Low,Close,Volume,{'x' * 140_000}\n"
    csv_dir = write_price_files(
        tmp_path,
        {
            "A.csv": header
            + "".join(f"2024-01-02,1,1,1,{n},1,\n" for n in range(2, 9000))
        },
    )
    lines = read_price_csv(spark, csv_dir).lines
    assert collect_as_map(lines, "line_no", "close") == {
        n: str(n) for n in range(2, 9000)
    }
    assert lines.select(spark_partition_id()).distinct().count() > 4


def test_every_line_is_accepted_or_quarantined_with_reasons(spark, universe, tmp_path):
    cases = {
        "A,2024-02-01,2024-01-02,1,2,1,2,100": [],
        "A,2024-02-01,2024-01-03,1,2,1,2,1e30": [("volume", "out_of_range", "1e30")],
        'A,2024-02-01,2024-01-04,"1,5","two\nlines",1,2,1': [
            ("open", "unreadable", "1,5"),
            ("high", "unreadable", "two\nlines"),
        ],
        "a,2024-02-01,2020-01-01,1,2,1,2,1": [
            ("ticker", "unknown_ticker", "a"),
            ("date", "out_of_range", "2020-01-01"),
        ],
        "A,2024-02-01,2024-02-30,1,2,1,,1": [
            ("date", "unreadable", "2024-02-30"),
            ("close", "missing", ""),
        ],
        "A,never,2024-01-02,1,2,1,2,1": [("fetched_at", "unreadable", None)],
        'A,2024-02-01,"2024-01-05,1,2,1,2,1': [("line", "unclosed_quote", None)],
        "A,2024-02-01,nonsense,1": [("line", "too_few_fields", None)],
        "A,2024-02-01,2024-01-08,1,2,1,2,1,x": [("line", "too_many_fields", None)],
    }
    header = "ticker,fetched_at,Date,Open,High,Low,Close,Volume"
    file_contents = {"a.csv": "\n".join([header, "", *cases]), "b.csv": "Date\nsoon"}
    counts = screen_price_files(
        spark, universe, write_price_files(tmp_path, file_contents), f"{tmp_path}/out"
    )
    assert counts == {
        "lines": 10,
        "accepted": 2,
        "rejected": 8,
        "faults": 12,
        "unusable_files": 1,
    }

    bars, quarantine = (
        read_dataset(spark, f"{tmp_path}/out/{name}") for name in ("bars", "quarantine")
    )
    assert collect_as_map(bars, "date", "volume") == {
        parse_datetime("2024-01-02"): 100,
        parse_datetime("2024-01-03"): 0,
    }
    expected = dict(list(cases.items())[2:]) | {
        "soon": [("line", "missing_columns", None)]
    }
    assert {
        row.raw_text: list(map(tuple, row.faults)) for row in quarantine.collect()
    } == expected
