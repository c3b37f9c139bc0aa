"""Test ranked search against brute-force BM25 scoring of every document for every item. All texts are synthetic."""

import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest

from newsdrift.llm.lexical_search import Bm25, build_lexical_index, ranked_search
from newsdrift.llm.postings import TopKResults, cluster_into_blocks, search_blocks
from tests.llm.corpus import (
    BENCHMARK,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows


def terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def brute_force_bm25(
    texts: dict, items: list[str | None], k: int = 10, k1: int = 8, b: int = 75
) -> list[dict]:
    docs = {doc_id: terms(text) for doc_id, text in texts.items() if terms(text)}
    doc_frequencies = Counter(term for counts in docs.values() for term in counts)
    n_docs = len(docs)
    n_terms = sum(counts.total() for counts in docs.values())
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_frequencies.items()
    }

    def score(query_tf: Counter, doc_tf: Counter) -> int:
        length_norm = 100 - b + b * doc_tf.total() * n_docs // n_terms
        return sum(
            n * idf[t] * (10**9 * doc_tf[t] // (1000 * doc_tf[t] + k1 * length_norm))
            for t, n in query_tf.items()
            if t in doc_tf
        )

    return [
        {"item_id": item_id, "rank": rank, "doc_id": doc_id, "score": -negated_score}
        for item_id, query_tf in enumerate(map(terms, items))
        for rank, (negated_score, doc_id) in enumerate(
            sorted(
                (-score(query_tf, docs[candidate_id]), candidate_id)
                for candidate_id in docs
            )[:k],
            1,
        )
        if negated_score
    ]


def make_benchmark(spark, items: list[str | None]):
    return make_dataframe(
        spark,
        BENCHMARK,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(items)],
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list]:
    rng = random.Random(5)
    texts = [
        f"the {generate_text(rng, rng.choice([1, 8, 60, 400]), rng.choice(['en', 'de', 'el']))}"
        for _ in range(300)
    ]
    texts += [texts[7]] * 150 + ["The-THE_the,Üb üb", "...", None]
    rng.shuffle(texts)
    items = [
        generate_text(rng, rng.choice([1, 5, 40]), rng.choice(["en", "de", "el"]))
        for _ in range(30)
    ]
    return texts, [
        *items,
        "the",
        "THE the Üb",
        max(texts, key=texts.count),
        "unheard",
        "",
        None,
        generate_text(rng, 20_000),
    ]


@pytest.mark.parametrize(
    ("shard_docs", "block_docs", "batch_bytes"),
    [(8192, 4, 2**20), (23, 1, 2**20), (99, 9, 999)],
)
def test_ranking_is_exact_for_any_shard_block_and_batch_size(
    spark, corpus, shard_docs, block_docs, batch_bytes
):
    texts, items = corpus
    index = build_lexical_index(make_documents(spark, texts).repartition(3), shard_docs)
    results = ranked_search(
        index,
        make_benchmark(spark, items),
        block_docs=block_docs,
        batch_bytes=batch_bytes,
    )
    assert_same_rows(
        collect_rows(results), brute_force_bm25(dict(enumerate(texts)), items)
    )


def test_ranking_is_exact_with_custom_parameters_and_chunked_tables(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr("newsdrift.llm.lexical_search._MAX_CELLS", 20_000)
    monkeypatch.setattr("newsdrift.llm.lexical_search._GROUP_TERMS", 100)
    texts, items = corpus
    index = build_lexical_index(make_documents(spark, texts).coalesce(2))
    results = ranked_search(
        index, make_benchmark(spark, items), k=3, scoring=Bm25(12, 40)
    )
    assert_same_rows(
        collect_rows(results),
        brute_force_bm25(dict(enumerate(texts)), items, k=3, k1=12, b=40),
    )


def test_handles_edge_case_documents_and_items(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in make_edge_case_rows()
        if row["doc_id"] is not None
    }
    items = [texts[3], texts[6], texts[7], None, " "]
    queries = make_benchmark(spark, items).union(make_benchmark(spark, items[:1]))
    queries = with_conflicting_columns(
        queries.union(
            make_dataframe(spark, BENCHMARK, [{"item_id": None, "text": texts[3]}])
        )
    )
    results = ranked_search(
        build_lexical_index(make_edge_case_documents(spark)), queries
    )
    assert_same_rows(collect_rows(results), brute_force_bm25(texts, items))


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["a"]), ([None, "?"], ["a"]), (["a"], []), (["a"], [None, "b"])],
)
def test_returns_no_rows_when_nothing_matches(spark, texts, items):
    results = ranked_search(
        build_lexical_index(make_documents(spark, texts)), make_benchmark(spark, items)
    )
    assert results.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert results.count() == 0


def test_broadcast_queries_do_not_require_package_on_executors(spark, monkeypatch):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    assert (
        ranked_search(
            build_lexical_index(make_documents(spark, ["a", "b"])),
            make_benchmark(spark, ["a"]),
        ).count()
        == 1
    )
    assert broadcast_values and b"newsdrift" not in pickle.dumps(broadcast_values)


def make_topic_impact_matrix(n_topics: int = 20, n_docs: int = 2000) -> np.ndarray:
    """Build a term-by-document impact matrix where each document has the first term and its topic's ten terms."""
    rng = np.random.default_rng(1)
    topic_mask = np.arange(10 * n_topics)[:, None] // 10 == rng.integers(
        n_topics, size=n_docs
    )
    term_mask = np.vstack([np.ones(n_docs, bool), topic_mask])
    return (term_mask * rng.integers(400_000, 900_000, term_mask.shape)).astype(
        np.float32
    )


def test_blocks_cluster_similar_documents_and_store_exact_max_impacts():
    impacts = make_topic_impact_matrix()
    blocks = cluster_into_blocks(
        impacts,
        np.arange(2000),
        np.arange(len(impacts)),
        np.ones(len(impacts), np.float32),
        8,
    )
    assert sorted(blocks.docs) == list(range(2000))
    for block_id, summary in enumerate(blocks.summaries.T):
        assert (
            summary == impacts[:, blocks.docs[blocks.block_of == block_id]].max(axis=1)
        ).all()
        assert np.count_nonzero(summary) == 11


def test_block_summaries_prune_off_topic_documents():
    impacts = make_topic_impact_matrix()
    query = (np.arange(11), np.ones(11, np.int64))
    top_k = TopKResults(10)
    scale = np.ones(len(impacts), np.float32)
    search_blocks(impacts[:, :1000], np.arange(1000), [query], [top_k], scale, 4)
    n_scored = search_blocks(
        impacts[:, 1000:], np.arange(1000, 2000), [query], [top_k], scale, 4
    )
    assert (
        top_k.ids.tolist()
        == np.argsort(-impacts[:11].sum(axis=0, dtype=np.int64), kind="stable")[
            :10
        ].tolist()
    )
    assert n_scored < 100
