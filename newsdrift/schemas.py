"""Schemas for the inputs, the two stores and the derived datasets. All timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

# Forward return horizons, in days.
HORIZONS = (1, 2, 5)

# The column that holds each row's change type in a merge, and its possible values.
CHANGE_TYPE_COLUMN = "_change"
INSERTED, UPDATED, DELETED, UNCHANGED = CHANGES = (
    "inserted",
    "updated",
    "deleted",
    "unchanged",
)

# The partition column of monthly tables, and its value for rows with a null timestamp.
PERIOD, NO_PERIOD = "period", "none"


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEEDS = build_schema(feed_seq=LONG, name=STRING, url=STRING)
UNIVERSE = build_schema(ticker=STRING, official_name=STRING, aliases=ArrayType(STRING))
LEXICON = build_schema(token=STRING, valence=DOUBLE)
RULE_WORDS = build_schema(word=STRING, kind=STRING)
EMOJI = build_schema(symbol=STRING, description=STRING)
IDIOMS = build_schema(phrase=STRING, valence=DOUBLE)

ENTRY = build_schema(
    link=STRING,
    title=STRING,
    published=STRING,
    updated=STRING,
    author=STRING,
    summary=STRING,
)
FEED_ENTRIES = build_schema(
    build_schema(poll_id=LONG, feed_seq=LONG, fetched_at=TIMESTAMP_NTZ, entry_seq=INT),
    ENTRY,
)
ENTRY_ARRIVAL = build_schema(
    fetched_at=TIMESTAMP_NTZ, feed_seq=LONG, poll_id=LONG, entry_seq=INT
)
FEED_DOCUMENTS = build_schema(
    document_id=LONG, feed_seq=LONG, fetched_at=TIMESTAMP_NTZ, body=STRING
)
DATE_FIXES = build_schema(
    fix_id=LONG, article_id=LONG, entered_at=TIMESTAMP_NTZ, new_time=STRING
)
PRICE_DOWNLOADS = build_schema(
    download_id=LONG,
    line_no=INT,
    ticker=STRING,
    fetched_at=TIMESTAMP_NTZ,
    date=STRING,
    open=STRING,
    high=STRING,
    low=STRING,
    close=STRING,
    adj_close=STRING,
    volume=STRING,
)
PRICE_FRAMES = build_schema(
    frame_id=LONG,
    ticker=STRING,
    fetched_at=TIMESTAMP_NTZ,
    headings=ArrayType(build_schema(level0=STRING, level1=STRING)),
    bars=ArrayType(build_schema(date=TIMESTAMP_NTZ, cells=ArrayType(DOUBLE))),
)

ARTICLES = build_schema(
    id=LONG,
    source=STRING,
    url=STRING,
    title=STRING,
    published_at=TIMESTAMP_NTZ,
    author=STRING,
    summary=STRING,
    text=STRING,
    tickers=STRING,
)
ARTICLE_KEY = ("url",)

PRICES = build_schema(
    id=LONG,
    ticker=STRING,
    date=TIMESTAMP_NTZ,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    adj_close=DOUBLE,
    close=DOUBLE,
    volume=LONG,
)
PRICE_KEY = ("ticker", "date")

FORWARD_RETURNS = build_schema(
    p0_date=TIMESTAMP_NTZ,
    **{f"p{days}_date": TIMESTAMP_NTZ for days in HORIZONS},
    **{f"ret_{days}d": DOUBLE for days in HORIZONS},
)
RETURNS = build_schema(
    build_schema(
        article_id=LONG,
        ticker=STRING,
        title=STRING,
        summary=STRING,
        published_at=TIMESTAMP_NTZ,
    ),
    FORWARD_RETURNS,
)
RETURNS_KEY = ("article_id", "ticker")

SENTIMENT = build_schema(
    article_id=LONG,
    title=STRING,
    summary=STRING,
    tickers=STRING,
    published_at=TIMESTAMP_NTZ,
    text=STRING,
    sentiment=DOUBLE,
)
MODEL = build_schema(RETURNS, sentiment=DOUBLE)

# Schemas of the tables in a data folder, keyed by table name.
TABLES = {
    "feeds": FEEDS,
    "feed_documents": FEED_DOCUMENTS,
    "feed_entries": FEED_ENTRIES,
    "articles": ARTICLES,
    "date_fixes": DATE_FIXES,
    "universe": UNIVERSE,
    "prices": PRICES,
    "price_downloads": PRICE_DOWNLOADS,
    "price_frames": PRICE_FRAMES,
    "lexicon": LEXICON,
    "rule_words": RULE_WORDS,
    "emoji": EMOJI,
    "idioms": IDIOMS,
    "opinion_articles": ARTICLES,
}
