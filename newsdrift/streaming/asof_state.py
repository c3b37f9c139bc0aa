"""Stream-stream as-of join backed by Spark's state store.

An article's as-of bars depend only on its ticker and day, so per-ticker state stores no articles: only the requested
days and the first and last bar of each day. That is at most one entry per calendar day, about 13 KB a year. State
never expires, because rows may arrive arbitrarily late. Each task pre-aggregates its rows by day before the shuffle,
so a skewed ticker with a third of all rows shuffles no more data than any other ticker that trades daily.

Spark has a high per-row and per-column overhead when calling a stateful function. Each ticker's input events and
results are therefore packed into bytes, like its state.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, struct, unix_date, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsdrift.functions.times import to_day, micros_to_time
from newsdrift.operators.merge import union_by_name
from newsdrift.operators.returns import filter_valid_bars
from newsdrift.schemas import HORIZONS

ASOF_BAR_NAMES = ["before", *(f"after_{days}" for days in HORIZONS)]

_MICROS_PER_DAY = 86_400 * 10**6
_BATCHES_PER_SUMMARY = 64
_TICKERS_PER_SLICE = 128

_BAR_DTYPE = np.dtype([("at", "<i8"), ("id", "<i8"), ("close", "<f8")])
_DAY_DTYPE = np.dtype("<i4")
_ASOF_BAR_FIELDS = [
    [(f"has_{bar}", "?"), (f"{bar}_at", "<i8"), (f"{bar}_close", "<f8")]
    for bar in ASOF_BAR_NAMES
]
_RESULT_DTYPE = np.dtype(
    [
        ("day", _DAY_DTYPE),
        ("is_revised", "?"),
        *(field for fields in _ASOF_BAR_FIELDS for field in fields),
    ]
)
_STATE_SCHEMA = "bars binary, days binary"
_PACKED_EVENTS = f"ticker string, {_STATE_SCHEMA}"
_PACKED_ANSWERS = "ticker string, answers binary"
_RESULT_SCHEMA = "ticker string, day int, is_revised boolean, " + ", ".join(
    f"has_{bar} boolean, {bar}_at long, {bar}_close double" for bar in ASOF_BAR_NAMES
)


def asof_join_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join a stream of (`ticker`, `day`) lookup requests to a stream of `bars`, regardless of arrival order.

    Each micro-batch emits one row per requested ticker and day, and one per previously requested day whose result
    changed; the latter are flagged `is_revised`. Results use the same structs as `asof.join_bars_around`. Bars are
    deduplicated by ticker and date, keeping the lowest id.
    """
    bar_events = filter_valid_bars(bars).select(
        "ticker", to_day("date").alias("day"), col("date").alias("at"), "id", "close"
    )
    events = union_by_name(bar_events, requests.select("ticker", "day")).dropna(
        subset=["ticker", "day"]
    )
    by_ticker = (
        events.withColumn("day", unix_date("day"))
        .mapInArrow(_pack_events, _PACKED_EVENTS)
        .groupBy("ticker")
    )
    packed = by_ticker.applyInPandasWithState(
        _update_ticker_state,
        _PACKED_ANSWERS,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    results = packed.mapInArrow(_unpack_results, _RESULT_SCHEMA)

    def build_bar_struct(name: str) -> Column:
        date = micros_to_time(col(f"{name}_at"))
        close = col(f"{name}_close")
        return when(
            col(f"has_{name}"), struct(date.alias("date"), close.alias("close"))
        ).alias(name)

    return results.select(
        "ticker",
        date_from_unix_date("day").alias("day"),
        "is_revised",
        *map(build_bar_struct, ASOF_BAR_NAMES),
    )


def _reduce_to_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the first bar, the last bar and one lookup request per ticker and day."""
    for chunk in batched(batches, _BATCHES_PER_SUMMARY):
        raw = pa.Table.from_batches(chunk)
        bar_columns = {
            name: raw[name].cast(pa.from_numpy_dtype(_BAR_DTYPE[name])).fill_null(0)
            for name in _BAR_DTYPE.names
        }
        events = pa.table(
            {"ticker": raw["ticker"], "day": raw["day"], "is_bar": raw["at"].is_valid()}
            | bar_columns
        )
        group_keys = ["ticker", "day", "is_bar"]
        distinct = (
            events.to_pandas()
            .sort_values(["at", "id"])
            .drop_duplicates([*group_keys, "at"])
        )
        is_interior = distinct.duplicated(
            group_keys, keep="first"
        ) & distinct.duplicated(group_keys, keep="last")
        yield from events.take(distinct.index[~is_interior].to_numpy()).to_batches()


def _pack_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate events by day, then pack each ticker's `bars` and requested `days` into one row."""
    for events in _reduce_to_days(batches):
        tickers, is_bar = events["ticker"].dictionary_encode(), events[
            "is_bar"
        ].to_numpy(zero_copy_only=False)
        ticker_indices = tickers.indices.to_numpy()
        n_tickers = len(tickers.dictionary)
        bars = _to_structured_array(
            [events[name].to_numpy()[is_bar] for name in _BAR_DTYPE.names], _BAR_DTYPE
        )
        days = events["day"].to_numpy().astype(_DAY_DTYPE)[~is_bar]
        packed = {
            "bars": _pack_by_group(bars, ticker_indices[is_bar], n_tickers),
            "days": _pack_by_group(days, ticker_indices[~is_bar], n_tickers),
        }
        yield pa.record_batch({"ticker": tickers.dictionary} | packed)


def _pack_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    order = np.argsort(group_ids, kind="stable")
    values, offsets = values[order], np.searchsorted(
        group_ids[order], np.arange(n_groups + 1)
    )
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _to_structured_array(columns: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


def _unpack_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TICKERS_PER_SLICE):
            chunk = batch.slice(start, _TICKERS_PER_SLICE)
            packed = chunk["answers"].to_pylist()
            ticker_indices = np.repeat(
                np.arange(len(chunk)),
                [len(payload) // _RESULT_DTYPE.itemsize for payload in packed],
            )
            results = np.frombuffer(b"".join(packed), _RESULT_DTYPE)
            columns = {name: results[name].copy() for name in _RESULT_DTYPE.names}
            yield pa.record_batch(
                {"ticker": chunk["ticker"].take(ticker_indices)} | columns
            )


def _update_ticker_state(
    key: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_bars, old_days = map(
        np.frombuffer,
        state.get if state.exists else (b"", b""),
        (_BAR_DTYPE, _DAY_DTYPE),
    )
    bars, requested_days = old_bars, old_days[:0]
    for events in batches:
        if new_bar_bytes := b"".join(events["bars"]):
            bars = _select_daily_boundary_bars(
                np.frombuffer(bars.tobytes() + new_bar_bytes, _BAR_DTYPE)
            )
        requested_days = np.union1d(
            requested_days, np.frombuffer(b"".join(events["days"]), _DAY_DTYPE)
        )

    days = np.union1d(old_days, requested_days)
    state.update((bars.tobytes(), days.astype(_DAY_DTYPE).tobytes()))
    (old_found, old_matches), (new_found, new_matches) = _look_up_asof_bars(
        old_bars, days
    ), _look_up_asof_bars(bars, days)
    is_revised = np.isin(days, old_days) & (
        (old_found != new_found) | (old_matches != new_matches)
    ).any(axis=0)
    should_emit = is_revised | np.isin(days, requested_days)
    bar_columns = (
        column
        for is_found, matches in zip(new_found, new_matches)
        for column in (is_found, matches["at"], matches["close"])
    )
    results = _to_structured_array([days, is_revised, *bar_columns], _RESULT_DTYPE)[
        should_emit
    ]
    yield pd.DataFrame({"ticker": [key[0]], "answers": [results.tobytes()]})


def _select_daily_boundary_bars(bars: np.ndarray) -> np.ndarray:
    bars = bars[np.lexsort((bars["id"], bars["at"]))]
    bars = bars[np.unique(bars["at"], return_index=True)[1]]
    _, first_indices, counts = np.unique(
        bars["at"] // _MICROS_PER_DAY, return_index=True, return_counts=True
    )
    return bars[np.union1d(first_indices, first_indices + counts - 1)]


def _look_up_asof_bars(
    bars: np.ndarray, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a match mask and the bars (zeros if missing), with a row per `ASOF_BAR_NAMES` entry and a column per day."""
    midnights = days.astype(np.int64) * _MICROS_PER_DAY
    before_indices = np.searchsorted(bars["at"], midnights, "right") - 1
    indices = np.array(
        [
            before_indices,
            *(
                np.searchsorted(bars["at"], midnights + n * _MICROS_PER_DAY)
                for n in HORIZONS
            ),
        ]
    )
    return (indices >= 0) & (indices < len(bars)), np.append(
        bars, np.zeros(1, _BAR_DTYPE)
    )[indices]
