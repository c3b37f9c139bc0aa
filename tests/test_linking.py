"""Tests for phrase search (broadcast and join strategies) and the tagging jobs."""

import random
import re

import pytest
from pyspark.sql.functions import col

from newsdrift import limits
from newsdrift.operators import dictionaries
from newsdrift.operators.linking import find_loose_mentions, with_mentioned_tickers
from newsdrift.operators.phrase_search import with_phrase_hits
from newsdrift.queries import tagging
from newsdrift.queries.catalog import load_sql
from newsdrift.schemas import ARTICLES, INT, STRING, UNIVERSE, build_schema
from newsdrift.sources.store import article_table
from newsdrift.sources.table import Table
from tests.support import (
    make_article,
    assert_same_rows,
    make_dataframe,
    collect_as_map,
    collect_rows,
    query_duckdb_rows,
    write_data_dir,
    write_rows,
)

TICKERS = [
    {"ticker": "APL", "official_name": "Apple, Inc.", "aliases": ["Apple"]},
    {"ticker": "TZ", "official_name": None, "aliases": ["Tolqa-Zuna"]},
    {"ticker": "ALL", "official_name": " ", "aliases": None},
    {"ticker": "^IX", "official_name": "", "aliases": [None, "--"]},
]


@pytest.fixture
def store(spark, tmp_path) -> str:
    articles = [
        make_article(1, None, title="Apple rises"),
        make_article(2, "", text="In the body: apple"),
        make_article(3, None, title="Nothing"),
        make_article(4, " ", title="Apple"),
        make_article(5, "STALE", title="Nothing"),
        make_article(6, "APL", title="Apple"),
    ]
    for article in articles:
        write_rows(
            tmp_path / "store" / "articles" / f"part-{article['id']}.parquet",
            ARTICLES,
            [article],
        )
    return f"{tmp_path}/store"


@pytest.fixture
def universe(tmp_path) -> str:
    return write_rows(tmp_path / "universe.parquet", UNIVERSE, TICKERS)


def read_stored_tags(spark, store: str) -> list[str | None]:
    return [
        tags
        for _, tags in sorted(
            collect_as_map(article_table(spark, store).read(), "id", "tickers").items()
        )
    ]


def test_phrase_search_matches_regex_reference(spark, either_dictionary_plan):
    rng = random.Random(3)

    def generate_text(max_length: int) -> str:
        return "".join(
            rng.choices(
                "abé7_  .^\u0301📈\u0870\U00031350", k=rng.randint(1, max_length)
            )
        )

    phrases = sorted({generate_text(4) for _ in range(400)})
    texts = [
        None,
        "",
        "a",
        "a",
        *(generate_text(25) for _ in range(400)),
        generate_text(1) + " a." * 20_000,
    ]
    df = make_dataframe(
        spark,
        build_schema(id=INT, text=STRING),
        [{"id": i, "text": text} for i, text in enumerate(texts)],
    )
    dictionary = make_dataframe(
        spark, build_schema(phrase=STRING), [{"phrase": phrase} for phrase in phrases]
    )

    assert collect_as_map(
        with_phrase_hits(df, dictionary, hits=col("text")), "id", "hits"
    ) == {
        i: [
            {"phrase": phrase}
            for phrase in phrases
            if re.search(rf"\b{re.escape(phrase)}\b", text or "")
        ]
        for i, text in enumerate(texts)
    }


def test_dictionary_is_broadcast_only_within_size_limits(spark, monkeypatch):
    monkeypatch.setattr(limits, "MAX_DICTIONARY_ENTRIES", 2)
    monkeypatch.setattr(limits, "MAX_DICTIONARY_BYTES", 100)

    def collect_dictionary(*phrases: str):
        df = make_dataframe(
            spark,
            build_schema(phrase=STRING),
            [{"phrase": phrase} for phrase in phrases],
        )
        return dictionaries.collect_if_broadcastable(df)

    assert collect_dictionary("b", "a").to_pylist() == [
        {"phrase": "a"},
        {"phrase": "b"},
    ]
    assert collect_dictionary("a", "b", "c") is None
    assert collect_dictionary("x" * 101) is None


def test_very_long_alias_is_matched(spark, tmp_path, either_dictionary_plan):
    alias = "long name " * 200
    articles = [
        make_article(1, title="APL"),
        make_article(2, text=alias),
        make_article(3, text=alias[20:]),
    ]
    data_dir = write_data_dir(
        tmp_path, articles=articles, universe=[{"ticker": "APL", "aliases": [alias]}]
    )
    assert collect_as_map(
        tagging.ticker_mentions(spark, data_dir), "article_id", "by_alias"
    ) == {1: False, 2: True}


@pytest.mark.parametrize(
    "name",
    [
        "ticker_mentions",
        "loose_ticker_mentions",
        "phrase_hit_audit",
        "tag_new_articles",
    ],
)
def test_linking_with_join_fallback_matches_reference_sql(
    spark, odd_data, monkeypatch, name
):
    monkeypatch.setattr(limits, "MAX_DICTIONARY_ENTRIES", 0)
    assert_same_rows(
        collect_rows(getattr(tagging, name)(spark, odd_data)),
        query_duckdb_rows(odd_data, load_sql(name)),
    )


def test_strict_mention_matching_edge_cases(spark):
    cases = {
        "Apple’s new phone": ["APL"],
        "pineapple and apples": [],
        "(apl) beats them all": ["ALL", "APL"],
        "Tolqa-Zuna misses its own spelling": [],
        "TOLQA\u00a0\nZUNA": ["TZ"],
        "the ^IX": [],
        "the^IX": ["^IX"],
    }
    articles = make_dataframe(
        spark, ARTICLES, [make_article(i, title=title) for i, title in enumerate(cases)]
    )
    assert (
        collect_as_map(
            with_mentioned_tickers(articles, make_dataframe(spark, UNIVERSE, TICKERS)),
            "title",
            "mentioned",
        )
        == cases
    )


def test_loose_matching_finds_punctuated_names(spark):
    articles = make_dataframe(
        spark, ARTICLES, [make_article(1, title="Apple buys Tolqa", summary="— Zuna")]
    )
    mentions = find_loose_mentions(articles, make_dataframe(spark, UNIVERSE, TICKERS))
    assert collect_as_map(mentions, "ticker", "found_strictly") == {
        "APL": True,
        "TZ": False,
    }
    tagged = with_mentioned_tickers(
        articles, make_dataframe(spark, UNIVERSE, TICKERS), loose=True
    )
    assert collect_as_map(tagged, "id", "mentioned") == {1: ["APL", "TZ"]}
