"""Load ticker and feed configuration from a table or a manually maintained JSON or YAML file."""

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsdrift.schemas import FEEDS, STRING, UNIVERSE, build_schema
from newsdrift.sources import files
from newsdrift.sources.inputs import read_input

try:
    import yaml
except ImportError:
    yaml = None

_CONFIG_SUFFIXES = (".json", ".yaml", ".yml")
_FEED_KEYS = ("name", "url", "folder")
_TYPE_DESCRIPTIONS = {
    str: "text (YAML needs quotes around numbers and words like ON)",
    list: "a list",
    dict: "a mapping",
}


def read_universe(spark: SparkSession, location: str) -> DataFrame:
    """Read the tickers with their official names and aliases.

    A config file lists the symbols under `universe`, their names under `map` or `name_map`, and lists of
    alternative names under `aliases`. Missing entries default to empty. Raises ValueError, naming the entry, for a
    value of the wrong type.
    """
    if not location.endswith(_CONFIG_SUFFIXES):
        return read_input(spark, location, UNIVERSE)
    config = _read_config(spark, location)
    name_map = _parse_symbol_mapping(
        config.get("map") or config.get("name_map"), f"{location}: map"
    )
    alias_map = _parse_symbol_mapping(config.get("aliases"), f"{location}: aliases")
    rows = []
    for position, ticker in enumerate(
        _require_type(config.get("universe") or [], list, f"{location}: universe"), 1
    ):
        _require_type(ticker, str, f"{location}: entry {position} of universe")
        name = _require_type(
            name_map.get(ticker, ""), str, f"{location}: the name of {ticker}"
        )
        aliases = _require_type(
            alias_map.get(ticker, []), list, f"{location}: the aliases of {ticker}"
        )
        aliases = [
            _require_type(alias, str, f"{location}: an alias of {ticker}")
            for alias in aliases
            if alias is not None
        ]
        rows.append({"ticker": ticker, "official_name": name, "aliases": aliases})
    return _create_dataframe(spark, rows, UNIVERSE)


def read_feeds(spark: SparkSession, location: str) -> DataFrame:
    """Read the feeds in their configured order.

    A config file lists them under `rss`, each with a `name`, a `url` and a landing `folder`, which defaults to the
    feed's 1-based position in the list. Raises ValueError, naming the entry, for a value of the wrong type.
    """
    if not location.endswith(_CONFIG_SUFFIXES):
        return read_input(spark, location, FEEDS)
    rows = []
    for seq, feed in enumerate(
        _require_type(
            _read_config(spark, location).get("rss") or [], list, f"{location}: rss"
        ),
        1,
    ):
        feed_config = {"name": None, "url": "", "folder": str(seq)} | _require_type(
            feed, dict, f"{location}: entry {seq} of rss"
        )
        fields = {
            key: _require_type(
                feed_config[key], str, f"{location}: the {key} of entry {seq} of rss"
            )
            for key in _FEED_KEYS
        }
        rows.append({"feed_seq": seq} | fields)
    return _create_dataframe(spark, rows, build_schema(FEEDS, folder=STRING))


def _read_config(spark: SparkSession, location: str) -> dict:
    text = files.read_text(spark, location)
    if location.endswith(".json"):
        return _require_type(json.loads(text), dict, location)
    if yaml is None:
        raise ImportError(
            f"Reading {location} needs PyYAML; a JSON file with the same content does not."
        )
    return _require_type(_parse_yaml(text) or {}, dict, location)


@lru_cache(maxsize=2)
def _parse_yaml(text: str) -> object:
    """Parse YAML. Cached because every refresh stage reads the same two files, and executors idle during parsing."""
    return yaml.load(
        text, yaml.CSafeLoader if yaml.__with_libyaml__ else yaml.SafeLoader
    )


def _parse_symbol_mapping(section: object, label: str) -> dict:
    entries = _require_type(section or {}, dict, label).items()
    return {
        _require_type(symbol, str, f"{label}: a symbol"): value
        for symbol, value in entries
        if value is not None
    }


def _require_type(value: object, expected_type: type, label: str):
    if not isinstance(value, expected_type):
        raise ValueError(
            f"{label} must be {_TYPE_DESCRIPTIONS[expected_type]}, not {value!r}"
        )
    return value


def _create_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    # A DataFrame created from Arrow has a known size, so Spark can broadcast it automatically.
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
