"""Timestamp parsing and date expressions, all independent of the session time zone."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    extract,
    find_in_set,
    get,
    length,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from newsdrift.functions.text import SPACE

MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# UTC offsets, in hours, for the time zone names used in RFC 822 dates.
ZONE_OFFSET_HOURS = {
    "GMT": 0,
    "UT": 0,
    "UTC": 0,
    "Z": 0,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}

_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]\d"
_TIMESTAMPED_FILENAME = (
    r"\A[_.]*(\d{4}-\d\d-\d\d)T(\d\d):?(\d\d):?(\d\d(?:\.\d{1,6})?)Z?(?:[_.].*)?\z"
)
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = f"{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}"
_PADDING = f"[{SPACE}]*+"

_ISO_TIME = (
    rf"{_DATE}(?:[T ]{_TIME_OF_DAY}(?:\.\d+)?(?:Z|[+-]{_HOUR}:{_MINUTE_OR_SECOND})?)?"
)
_RFC822_ZONE = f"[+-]{_HOUR}{_MINUTE_OR_SECOND}|{'|'.join(ZONE_OFFSET_HOURS)}"
_RFC822_TIME = rf"\d\d? (?:{'|'.join(MONTHS)}) {_YEAR} {_HOUR}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND})? (?:{_RFC822_ZONE})"
_WEEKDAY = r"[A-Za-z]++, *+(?=\d\d? )"
_FEED_TIME = rf"\A{_PADDING}(?:{_WEEKDAY})?({_ISO_TIME}|{_RFC822_TIME}){_PADDING}\z"
_BAR_TIME = rf"\A{_DATE}(?: {_TIME_OF_DAY})?\z"
_USER_INPUT_TIME = rf"\A{_DATE}(?:[T ]{_TIME_OF_DAY}(?:\.\d{{1,6}})?Z?)?\z"


def parse_feed_time(text: Column) -> Column:
    """Parse an RFC 822 or ISO 8601 timestamp to UTC with second precision; null for other formats or invalid dates."""
    # Transforming a single-element array avoids re-evaluating the regex for every reference to the match.
    matched = array_remove(array(regexp_extract(text, _FEED_TIME, 1)), "")
    in_utc = transform(
        matched,
        lambda time: when(time.substr(5, 1) == "-", _parse_iso_time(time)).otherwise(
            _parse_rfc822_time(time)
        ),
    )
    return get(F.filter(in_utc, lambda time: F.year(time).between(MINYEAR, MAXYEAR)), 0)


def parse_bar_time(text: Column) -> Column:
    """Parse a price file timestamp in `YYYY-MM-DD[ HH:MM:SS]` format; return null for anything else."""
    return _to_time(when(text.rlike(_BAR_TIME), text))


def parse_entered_time(text: Column) -> Column:
    """Parse a user-entered UTC date and optional time with microsecond precision; return null for anything else."""
    return _to_time(when(text.rlike(_USER_INPUT_TIME), text))


def to_utc_time(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a `timestamp_ntz` in UTC."""
    return micros_to_time(unix_micros(timestamp))


def micros_to_time(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`."""
    return timestamp_add("MICROSECOND", micros, _to_time(lit("1970-01-01")))


def parse_filename_time(name: Column) -> Column:
    """Parse the timestamp prefix of a filename like `2025-10-20T03:00:00.5_17.xml` (colons optional); null if none."""
    return _to_time(
        when(
            name.rlike(_TIMESTAMPED_FILENAME),
            regexp_replace(name, _TIMESTAMPED_FILENAME, "$1 $2:$3:$4"),
        )
    )


def to_day(time: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(time).cast("date")


def to_month(time: str) -> Column:
    """Format a timestamp column as `YYYY-MM`."""
    return substring_index(to_day(time).cast("string"), "-", 2)


def is_midnight(time: str) -> Column:
    """Return whether the timestamp is exactly midnight."""
    return col(time) == to_day(time).cast("timestamp_ntz")


def days_before(time: Column, days: int) -> Column:
    """Subtract the given number of days from a timestamp."""
    return time - make_dt_interval(lit(days))


def whole_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return time - make_dt_interval(secs=extract(lit("second"), time) % 1)


def _to_time(text: Column) -> Column:
    # A failed `try_cast` throws and catches an exception internally, so callers pre-validate where possible.
    return text.try_cast("timestamp_ntz")


def _parse_iso_time(time: Column) -> Column:
    has_offset = (length(time) > 19) & time.substr(-6, 1).isin("+", "-")
    return _subtract_utc_offset(
        time.substr(1, 19), when(has_offset, replace(time.substr(-6, 6), lit(":")))
    )


def _parse_rfc822_time(time: Column) -> Column:
    day, month, year, hms, zone = (
        substring_index(substring_index(time, " ", n), " ", -1) for n in range(1, 6)
    )
    date = concat_ws("-", year, find_in_set(month, lit(",".join(MONTHS))), day)
    offsets = expr(
        "map("
        + ", ".join(
            f"'{name}', '{hours}00'" for name, hours in ZONE_OFFSET_HOURS.items()
        )
        + ")"
    )
    return _subtract_utc_offset(
        concat(date, lit(" "), hms), coalesce(try_element_at(offsets, zone), zone)
    )


def _subtract_utc_offset(local_time: Column, signed_hhmm: Column) -> Column:
    hhmm = coalesce(signed_hhmm.cast("int"), lit(0))
    return _to_time(local_time) - make_dt_interval(
        hours=(hhmm / 100).cast("int"), mins=hhmm % 100
    )
