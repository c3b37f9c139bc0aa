"""Tests for URL rules on hand-written cases and gradient-boosted trees on held-out URLs. All URLs are synthetic."""

import math
import random

import pyarrow.parquet as pq
import pytest

from newsdrift.llm import url_filter
from newsdrift.llm.queries import URL_RULES
from newsdrift.llm.url_filter import fit_url_model, classify_urls, lexical_features
from newsdrift.schemas import LONG, STRING, build_schema
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_dataframe, collect_as_map


def make_pages(spark, urls: list[str | None]):
    return make_dataframe(
        spark,
        build_schema(page_id=LONG, url=STRING),
        [{"page_id": n, "url": url} for n, url in enumerate(urls)],
    )


def generate_url(rng: random.Random, is_spam: bool) -> str:
    domain = generate_text(rng, 1)
    path = generate_text(rng, rng.randint(1, 3)).replace(" ", "/")
    spam_urls = [
        f"http://{rng.getrandbits(60):x}.example/{path}",
        f"https://{domain}.invalid/{path}",
    ]
    spam_urls.append(f"https://{domain}.example/{path}?a=1&b=2&c={rng.randrange(99)}")
    return (
        rng.choice(spam_urls)
        if is_spam
        else f"https://{domain}.example/{path}{rng.choice(['', '?page=2'])}"
    )


@pytest.fixture(scope="module")
def crawl(spark):
    rng = random.Random(13)
    return make_pages(
        spark, [generate_url(rng, page_id % 2 == 1) for page_id in range(900)]
    )


@pytest.fixture(scope="module")
def model(crawl):
    return fit_url_model(
        crawl.filter("page_id < 600").selectExpr("url", "page_id % 2 = 1 AS blocked"),
        400,
        trees=5,
    )


def test_classifies_held_out_urls_with_and_without_broadcast(crawl, model, monkeypatch):
    verdicts = collect_as_map(
        classify_urls(crawl.filter("page_id >= 600"), model), "page_id", "verdict"
    )
    assert (
        sum(
            verdict == ["allow", "block"][page_id % 2]
            for page_id, verdict in verdicts.items()
        )
        >= 294
    )
    monkeypatch.setattr("newsdrift.limits.MAX_BROADCAST_KEYS", 0)
    assert (
        collect_as_map(
            classify_urls(crawl.filter("page_id >= 600"), model), "page_id", "verdict"
        )
        == verdicts
    )


def test_probabilities_match_manual_traversal_of_saved_trees(crawl, model, tmp_path):
    def predict_tree(tree_id: int, features) -> float:
        node = nodes[tree_id, 0]
        while node["leftChild"] >= 0:
            goes_left = (
                features[node["split"]["featureIndex"]]
                <= node["split"]["leftCategoriesOrThreshold"][0]
            )
            node = nodes[tree_id, node["leftChild" if goes_left else "rightChild"]]
        return node["prediction"]

    model.trees.save(f"{tmp_path}/trees")
    node_rows = pq.read_table(tmp_path / "trees" / "data").to_pylist()
    weights = model.trees.treeWeights
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }
    feature_rows = url_filter._with_features(
        crawl, model.suffixes, model.blocked_share, "page_id"
    ).collect()
    margins = {
        row.page_id: sum(
            w * predict_tree(tree_id, row.features) for tree_id, w in enumerate(weights)
        )
        for row in feature_rows
    }
    expected = {
        page_id: 1 / (1 + math.exp(-2 * margin)) for page_id, margin in margins.items()
    }
    assert collect_as_map(
        model.score(crawl), "page_id", "block_probability"
    ) == pytest.approx(expected)


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "http://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://org/ES/://com/de/": ("org", "/ES/://com/de/", "org/", "allow"),
        "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    classified_rows = (
        classify_urls(make_pages(spark, list(cases)), model, URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [
        row[1 : len(expected) + 1]
        for row, expected in zip(classified_rows, cases.values())
    ] == list(cases.values())


def test_lexical_features(spark):
    features = lexical_features("url")
    (row,) = (
        make_pages(spark, ["a://b-1.cc11/d/e?f&g"])
        .withColumns(features)
        .select(*features)
        .collect()
    )
    assert row[:8] == (20, 8, 4, 2, 2, 1, 3 / 20, 3 / 8)
    assert (row.host_entropy, row.parameters) == (pytest.approx(2.155639), 2)


def test_handles_edge_case_rows(spark, model):
    edge_case_df = make_pages(spark, [None, "", "http://a.example/" + "é7" * 100_000])
    edge_case_df = with_conflicting_columns(
        edge_case_df.union(edge_case_df).union(edge_case_df.selectExpr("NULL", "url"))
    )
    assert [
        row.verdict in ("allow", "block")
        for row in classify_urls(edge_case_df, model).collect()
    ] == [True] * 9
    assert classify_urls(edge_case_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("label", "verdict"),
    [("boolean(NULL)", "allow"), ("false", "allow"), ("true", "block")],
)
def test_predicts_constant_when_trained_on_fewer_than_two_classes(
    crawl, label, verdict
):
    constant_model = fit_url_model(
        with_conflicting_columns(crawl.selectExpr("url", f"{label} AS blocked"))
    )
    assert set(
        collect_as_map(
            classify_urls(crawl, constant_model), "page_id", "verdict"
        ).values()
    ) == {verdict}
