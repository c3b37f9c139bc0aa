"""Tests for parsing, salvaging and ingesting feeds. All documents, including malformed ones, are synthetic."""

import json
import os

import pytest

from newsdrift.limits import SMALL_TABLE_BYTES
from newsdrift.operators.feeds import documents_to_articles, parse_documents
from newsdrift.operators.salvage import salvage_entries
from newsdrift.queries.feeds import recover_broken_feeds
from newsdrift.queries.views import load_tables
from newsdrift.schemas import ENTRY, FEED_DOCUMENTS
from newsdrift.sources.inputs import load
from tests.support import (
    parse_datetime,
    make_feed_document,
    entry,
    make_dataframe,
    get_test_data_dir,
    get_query_plan,
    collect_rows,
    make_rss,
    write_data_dir,
)

FEEDS = [
    {"feed_seq": 1, "name": "Wire", "url": ""},
    {"feed_seq": 2, "name": "Daily", "url": ""},
]


def collect_feed_entries(spark, parse_fn, *bodies) -> list[dict]:
    documents_df = make_dataframe(
        spark,
        FEED_DOCUMENTS,
        [
            make_feed_document(document_id, body)
            for document_id, body in enumerate(bodies)
        ],
    )
    rows = collect_rows(
        parse_fn(documents_df)
        .orderBy("document_id", "entry_seq")
        .drop("document_id", "feed_seq", "fetched_at")
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_rss_fields_use_first_matching_direct_child(spark):
    body = make_rss(
        "<media:title>Cover</media:title><image><title>Logo</title></image>"
        "<title>\u00a0A <b>bold</b>move &amp;amp; <![CDATA[<i>&lt;]]>&#8217;</title><title>Second</title>"
        "<author> </author><dc:creator>Ana</dc:creator><dc:date>soon</dc:date>",
        "",
    )
    assert collect_feed_entries(spark, parse_documents, body) == [
        {
            "entry_seq": 1,
            "title": "A move &amp; <i>&lt;’",
            "updated": "soon",
            "author": "Ana",
        },
        {"entry_seq": 2},
    ]


def test_atom_entries_use_alternate_link(spark):
    body = (
        '<?xml version="1.0" encoding="ISO-8859-1"?><feed xmlns="urn:example"><link href="home"/><entry>'
        '<link rel="self" href="own"/><link rel="alternate" href="a?x=1&amp;y=2"/><link href="later"/>'
        "<author><email>e</email><name>Zoë</name></author><summary>S</summary></entry></feed>"
    )
    expected = {"entry_seq": 1, "link": "a?x=1&y=2", "author": "Zoë", "summary": "S"}
    assert collect_feed_entries(spark, parse_documents, body) == [expected]


def test_invalid_documents_do_not_affect_valid_documents(spark):
    valid_body = make_rss("<link>a</link>")
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10)
    )
    entity_bomb = f'<!DOCTYPE rss [<!ENTITY e0 "ha">{nested_entities}]>' + make_rss(
        "<title>&e10;</title>"
    )
    invalid_bodies = [
        None,
        "",
        valid_body[:-3],
        valid_body + "x",
        "<html><item/></html>",
        make_rss("<title>R&D</title>"),
        entity_bomb,
    ]
    assert collect_feed_entries(
        spark, parse_documents, *invalid_bodies, valid_body
    ) == [{"entry_seq": 1, "link": "a"}]


def test_salvage_recovers_entries_from_malformed_xml_and_strips_markup(spark):
    malformed_body = make_rss(
        "<source><title>Other feed</title></source><title>R&D&nbsp;up</title><link>a?x=1&copy=2&amp;z</link>"
        "<description><p>One<br>two</description>",
        "<title><![CDATA[</item> <b>kept</b>]]></title><dc:creator>Ana</dc:creator>",
    )
    truncated_body = (
        '<feed><entry><link rel="self" href="own"/><link href="b"/><author><name>Zoë</name></author></entry>'
        '<entry><title>Last &lt;b&gt;words&lt;/b&gt;</title><link href="https://news.exa'
    )
    assert collect_feed_entries(
        spark,
        salvage_entries,
        malformed_body,
        truncated_body,
        make_rss("<link>whole</link>"),
        None,
        "<html>",
    ) == [
        {
            "entry_seq": 1,
            "link": "a?x=1&copy=2&z",
            "title": "R&D up",
            "summary": "One two",
            "is_complete": True,
        },
        {"entry_seq": 2, "title": "kept", "author": "Ana", "is_complete": True},
        {"entry_seq": 1, "link": "b", "author": "Zoë", "is_complete": True},
        {"entry_seq": 2, "title": "Last words", "is_complete": False},
    ]


def test_salvage_handles_very_long_entries(spark):
    body = make_rss(
        "<link>a</link><description>" + "<b>word</b> " * 30_000 + "</description>"
    )[:-1]
    assert (
        collect_feed_entries(spark, salvage_entries, body)[0]["summary"].split()
        == ["word"] * 30_000
    )


def test_salvage_recovers_all_entries_when_only_closing_tag_is_truncated(
    spark, tmp_path
):
    documents_df = load(spark, get_test_data_dir("sf0.01"), "feed_documents").distinct()
    columns = [
        "document_id",
        "entry_seq",
        *(name for name in ENTRY.names if name not in ("title", "summary")),
    ]
    expected_df = parse_documents(documents_df).select(*columns)
    valid_documents = collect_rows(
        documents_df.join(expected_df, "document_id", "left_semi")
    )
    truncated_data_dir = write_data_dir(
        tmp_path,
        feed_documents=[
            row | {"body": row["body"].rstrip()[:-2]} for row in valid_documents
        ],
    )
    assert sorted(
        recover_broken_feeds(spark, truncated_data_dir).select(*columns).collect()
    ) == sorted(expected_df.collect())


def test_documents_are_parsed_without_shuffle(spark, odd_data):
    plan = get_query_plan(
        documents_to_articles(*load_tables(spark, odd_data, "feed_documents", "feeds"))
    )
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan
