"""Tests for cleaning, reshaping and loading prices. All malformed files are synthetic."""

import os

import pytest

from newsdrift.operators.price_frames import inspect_frames, unstack_frames
from newsdrift.operators.price_lines import clean_lines
from newsdrift.schemas import PRICE_DOWNLOADS, PRICE_FRAMES, UNIVERSE
from newsdrift.sources.price_csv import read_price_csv
from tests.odd_tables import FIELDS
from tests.support import (
    parse_datetime,
    make_bars,
    make_dataframe,
    make_price_line,
    collect_as_map,
)


def make_price_frame(
    frame_id: int, headers: list[tuple], cells: list[float] | None = None
) -> dict:
    return {
        "frame_id": frame_id,
        "ticker": "A",
        "fetched_at": parse_datetime("2024-02-01"),
        "headings": [
            {"level0": level0, "level1": level1} for level0, level1 in headers
        ],
        "bars": [
            {
                "date": parse_datetime("2024-01-02"),
                "cells": cells or [float(n) for n in range(len(headers))],
            }
        ],
    }


def test_clean_lines_reports_first_validation_failure(spark):
    cases = [
        (make_price_line(0, "nonsense", ticker="a"), "unknown_ticker"),
        (make_price_line(1, "2024-02-30", close=None), "bad_date"),
        (make_price_line(2, "2024-02-01", close=None), "outside_window"),
        (make_price_line(3, "2023-01-31 23:59:59"), "outside_window"),
        (make_price_line(4, "2024-01-02", close="NaN"), "missing_ohlc"),
        (make_price_line(5, "2023-02-01", close="-1"), "ok"),
    ]
    lines = make_dataframe(spark, PRICE_DOWNLOADS, [row for row, _ in cases])
    universe = make_dataframe(spark, UNIVERSE, [{"ticker": "A"}])
    assert collect_as_map(clean_lines(lines, universe), "line_no", "verdict") == {
        row["line_no"]: verdict for row, verdict in cases
    }


def test_detects_frame_layout_and_extracts_close_for_requested_ticker(spark):
    header_layouts = [
        [(field, None) for field in FIELDS if field != "Adj Close"],
        [(field, ticker) for field in FIELDS for ticker in "BA"],
        [(ticker, field) for ticker in "BA" for field in FIELDS],
        [(field, "") for field in reversed(FIELDS)],
        [(ticker, field) for ticker in "BC" for field in FIELDS],
        [(field, "A") for field in FIELDS if field != "Adj Close"],
        [("Close", None), ("High", None)],
        [],
    ]
    frames = make_dataframe(
        spark,
        PRICE_FRAMES,
        [make_price_frame(*frame_args) for frame_args in enumerate(header_layouts)],
    )
    inspected = (
        inspect_frames(frames).orderBy("frame_id").select("layout", "missing_fields")
    )
    assert [tuple(row) for row in inspected.collect()] == [
        ("flat", ""),
        ("field_first", ""),
        ("ticker_first", ""),
        ("field_first_unlabelled", ""),
        ("ticker_first_unlabelled", ""),
        ("unexpected", "Open,High,Low,Close,Volume"),
        ("flat", "Open,Low,Volume"),
        ("empty", "Open,High,Low,Close,Volume"),
    ]
    assert collect_as_map(
        unstack_frames(inspect_frames(frames)), "frame_id", "close"
    ) == {0: 3, 1: 7, 2: 9, 3: 2, 4: None}


def test_wide_csv_loads_without_reading_whole_file_into_memory(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.binaryFile.maxLength", 100)
    extra_columns = [f"extra column {i:036d}" for i in range(200)]
    rows = [
        [*extra_columns, "Date,Open,High,Low,Close,Volume"],
        [*extra_columns, "2024-01-02,1,2,1,5,9"],
    ]
    (tmp_path / "A B%20.csv").write_text("\n".join(map(",".join, rows)))
    lines, skipped = read_price_csv(spark, str(tmp_path))
    assert (collect_as_map(lines, "ticker", "close"), skipped.count()) == (
        {"A B%20": "5"},
        0,
    )
