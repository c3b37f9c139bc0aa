"""Readers for job inputs: Parquet files or folders, and CSV exports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when
from pyspark.sql.types import StructType

from newsdrift.functions.faults import UNREADABLE, WHOLE_LINE, fault, faults_of_line
from newsdrift.functions.numbers import nan_to_null
from newsdrift.functions.times import to_utc_time
from newsdrift.schemas import PRICE_DOWNLOADS, STRING, TABLES, build_schema
from newsdrift.sources import files
from newsdrift.sources.layouts import open_table

# RFC 4180: quoted values may contain commas, doubled quotes and line breaks.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_malformed_line"
_QUOTED_VALUE_PATTERN = r'(?<![^,])(?:"[^"]*+")++(?![^,])'


def read_input(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a location with an explicit schema. Columns missing from the files are null."""
    table = open_table(spark, location, schema)
    return table.read() if table.exists else spark.read.schema(schema).parquet(location)


def read_export(
    spark: SparkSession,
    location: str,
    schema: StructType,
    required_columns: Iterable[str],
) -> DataFrame:
    """Read an external export (Parquet, a `.csv` file or a folder of CSV files) and cast it to `schema`.

    Columns are matched by name. A value that fails to cast, such as an invalid timestamp, becomes null, as does a
    missing column unless it is in `required_columns`. All CSV files in a folder must have the same header.
    CSV files are splittable unless a value contains a line break; such exports are best supplied as multiple files.
    """
    return read_export_with_errors(spark, location, schema, required_columns).drop(
        "faults"
    )


def read_export_with_errors(
    spark: SparkSession,
    location: str,
    schema: StructType,
    required_columns: Iterable[str],
) -> DataFrame:
    """Like `read_export`, but add a `faults` column with each row's cast failures or its malformed CSV line.

    Spark only detects a line with the wrong number of fields if it parses all columns, so none may be pruned.
    """
    raw_df = (
        _read_csv(spark, location)
        if _is_csv(spark, location)
        else _read_stored_dataset(spark, location)
    )
    _require_columns(raw_df, location, required_columns)
    available_cols = {
        name: to_utc_time(name) if dtype == "timestamp" else col(name)
        for name, dtype in raw_df.dtypes
    }
    source_cols = {
        name: available_cols.get(name, lit(None))
        for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
    }
    typed_cols = {
        field.name: source_cols[field.name].try_cast(field.dataType) for field in schema
    }
    cast_failed = {
        name: source_cols[name].isNotNull() & value.isNull()
        for name, value in typed_cols.items()
    }
    errors = faults_of_line(
        fault(
            WHOLE_LINE,
            when(source_cols[_CORRUPT_RECORD_COLUMN].isNotNull(), "malformed"),
            source_cols[_CORRUPT_RECORD_COLUMN],
        ),
        *(
            fault(name, when(cast_failed[name], UNREADABLE), source_cols[name])
            for name in typed_cols
        ),
    )
    return raw_df.select(
        *(value.alias(name) for name, value in typed_cols.items()),
        errors.alias("faults"),
    )


def read_price_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read raw price downloads. Raises ValueError if a column other than the adjusted close is missing."""
    required_columns = [name for name in PRICE_DOWNLOADS.names if name != "adj_close"]
    _require_columns(_read_stored_dataset(spark, location), location, required_columns)
    return read_input(spark, location, PRICE_DOWNLOADS)


def read_dataset(
    spark: SparkSession, location: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a dataset with its stored schema, replacing NaN with null.

    Raises FileNotFoundError if it is missing or partially written, and ValueError if it lacks a required column.
    """
    df = _read_stored_dataset(spark, location)
    _require_columns(df, location, required_columns)
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in a data folder: `NAME.parquet` if it exists, otherwise `NAME`, as used by stores."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return parquet_path if files.exists(spark, parquet_path) else f"{data_dir}/{name}"


def location_if_present(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return an optional table's path in a data folder, or None if it does not exist."""
    location = table_location(spark, data_dir, name)
    return location if files.exists(spark, location) else None


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from a data folder by name."""
    return read_input(spark, table_location(spark, data_dir, name), TABLES[name])


def _is_csv(spark: SparkSession, location: str) -> bool:
    def has_files(suffix: str) -> bool:
        return bool(files.glob_names(spark, f"{location}/*{suffix}"))

    return location.endswith(".csv") or (
        has_files(".csv") and not has_files(".parquet")
    )


def _read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files, disabling `multiLine` to keep them splittable if every quote belongs to a single-line value."""
    unmatched_quotes_df = spark.read.text(location).filter(
        regexp_replace("value", _QUOTED_VALUE_PATTERN, "").contains('"')
    )
    options = CSV_OPTIONS | {
        "multiLine": not unmatched_quotes_df.isEmpty(),
        "enforceSchema": files.is_file(spark, location),
    }
    schema = build_schema(
        spark.read.options(**options).csv(location).schema,
        **{_CORRUPT_RECORD_COLUMN: STRING},
    )
    return spark.read.options(**options).csv(
        location, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )


def _read_stored_dataset(spark: SparkSession, location: str) -> DataFrame:
    return open_table(spark, location).read()


def _require_columns(
    df: DataFrame, location: str, required_columns: Iterable[str]
) -> None:
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"The dataset at {location} lacks the columns: {', '.join(missing)}"
        )
