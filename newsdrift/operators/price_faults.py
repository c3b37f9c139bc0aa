"""Validation of raw price lines that reports every fault, not just the first rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from newsdrift.functions.faults import (
    MISSING,
    OUT_OF_RANGE,
    UNREADABLE,
    WHOLE_LINE,
    fault,
    faults_of_line,
)
from newsdrift.functions.numbers import fits_64_bits, parse_number
from newsdrift.operators.price_lines import (
    BAR_VALUES,
    LOOKBACK_DAYS,
    OK,
    clean_lines,
    is_outside_window,
)


def validate_lines(
    lines: DataFrame, universe: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Parse lines with `clean_lines` and add `faults` and `rejected`. The input needs a nullable `defect` column.

    A value is missing if empty, unreadable if it fails to parse, and out of range if it is a date outside the
    lookback window or a volume that overflows 64 bits. Columns absent from the file are not reported as faults.
    Adjusted close and volume faults are reported but do not reject the line, since both columns have defaults.
    """
    validated = clean_lines(
        lines.withColumn("_given", struct("date", *BAR_VALUES)), universe, lookback_days
    )
    verdict = col("verdict")
    is_fetched_at_null = col("fetched_at").isNull()
    parsed_columns = {"date": col("date")} | {
        name: parse_number(col(f"_given.{name}")) for name in BAR_VALUES
    }
    is_out_of_range = {
        "date": is_outside_window(lookback_days),
        "volume": ~fits_64_bits(parsed_columns["volume"]),
    }

    def validate_column(name: str) -> Column:
        raw_value = col(f"_given.{name}")
        reason = when(raw_value == "", MISSING).when(
            raw_value.isNotNull() & parsed_columns[name].isNull(), UNREADABLE
        )
        return fault(
            name,
            reason.when(is_out_of_range.get(name, lit(False)), OUT_OF_RANGE),
            raw_value,
        )

    faults = faults_of_line(
        fault(WHOLE_LINE, col("defect")),
        fault("ticker", when(verdict == "unknown_ticker", verdict), col("ticker")),
        fault("fetched_at", when(is_fetched_at_null, UNREADABLE)),
        *map(validate_column, parsed_columns),
    )
    is_rejected = col("defect").isNotNull() | is_fetched_at_null | (verdict != OK)
    return validated.withColumns({"faults": faults, "rejected": is_rejected}).drop(
        "_given", "verdict", "defect"
    )
