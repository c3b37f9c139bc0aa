"""Test unigram scores against pure Python token counts, and the maximum-entropy model on held-out texts."""

import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from newsdrift.llm import maxent
from newsdrift.llm.lm_scoring import fit_language_model, score_documents
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_as_map

SMALL_MODEL_OPTIONS = {
    "frequent_tokens": 60,
    "hash_bits": 14,
    "syncs": 2,
    "shard_tokens": 10_000,
}


def tokens(text: str | None) -> list[bytes | None]:
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), None]


def compute_expected_score(training: list[str | None], text: str | None) -> tuple:
    counts = Counter(
        token for training_text in training for token in tokens(training_text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
        ),
    )


def generate_patterned_text(rng: random.Random) -> str:
    """Generate four-word phrases where the first word determines the second, and the second determines the fourth."""
    return " ".join(
        f"A{n} b{n} {generate_text(rng, 1)} c{n}" for n in rng.choices(range(15), k=25)
    )


@pytest.fixture(scope="module")
def training() -> list[str]:
    rng = random.Random(21)
    return [generate_patterned_text(rng) for _ in range(600)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(make_documents(spark, training), **SMALL_MODEL_OPTIONS)


def test_base_scores_count_frequent_and_rare_tokens_exactly(spark, training, model):
    texts = [
        training[0],
        "a1\x0bB1 É\u00a0é END unseen",
        generate_patterned_text(random.Random(22)),
    ]
    scores = (
        score_documents(make_documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row[1:4] for row in scores] == [
        compute_expected_score(training, text) for text in texts
    ]


def test_ngram_and_skip_gram_features_improve_held_out_scores(spark, model):
    texts = [
        generate_patterned_text(random.Random(23)),
        "a1 b1 th c1",
        "a1 b1 th c2",
        "a2 b1 th c1",
    ]
    scores = score_documents(make_documents(spark, texts), model).selectExpr(
        "doc_id", "score - base_score AS gain"
    )
    gains = collect_as_map(scores, "doc_id", "gain")
    assert gains[0] > 0.6 * 101
    assert gains[1] > max(gains[2], gains[3]) + 1


@pytest.mark.parametrize(
    ("stem", "frequent_tokens"), [("w", 1), ("w" * 70, 60)], ids=["rare", "long"]
)
def test_learns_word_order_for_rare_and_long_tokens(spark, stem, frequent_tokens):
    rng = random.Random(24)
    texts = [
        " ".join(f"{stem}a{n} {stem}b{n}" for n in rng.choices(range(15), k=25))
        for _ in range(300)
    ]
    fitted = fit_language_model(
        make_documents(spark, texts),
        **SMALL_MODEL_OPTIONS | {"frequent_tokens": frequent_tokens},
    )
    test_texts = [
        f"{stem}{first} {stem}{second}"
        for first, second in [("a1", "b1"), ("a2", "b1"), ("a1", "b2")]
    ]
    scores = score_documents(make_documents(spark, test_texts), fitted).selectExpr(
        "doc_id", "score - base_score AS gain"
    )
    gains = collect_as_map(scores, "doc_id", "gain")
    assert gains[0] > max(gains[1], gains[2]) + 0.5


def test_next_token_probabilities_sum_to_one(model):
    vocabulary = model.vocabulary
    counts = model.counts.toArrow()
    _, seen_ids = vocabulary.encode(counts["token"].combine_chunks())
    unseen_ids = np.arange(len(vocabulary.tokens), len(vocabulary.leaves))
    leaves = vocabulary.leaves.take(np.append(seen_ids, unseen_ids))
    smoothed_counts = np.append(
        counts["count"].to_numpy() + 0.5,
        np.full(len(unseen_ids), 0.5 / len(unseen_ids)),
    )
    unigram_probs = smoothed_counts / (
        model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    )
    for history in (["a1", "b1"], ["b5", "unseen"]):
        hashes, _ = vocabulary.encode(pa.array([*history, "next"]))
        features = maxent.context_features(hashes, np.array([0, 3]))[
            :, [2] * len(leaves)
        ]
        gains = maxent.Scorer(model.tree, model.weights).gains(features, leaves)
        assert np.exp(gains) @ unigram_probs == pytest.approx(1, abs=1e-5)


def test_gains_match_dense_softmax_at_each_node(model):
    hashes, token_ids = model.vocabulary.encode(
        pa.array("a1 b1 th c1 unseen b9".split())
    )
    features = maxent.context_features(hashes, np.array([0, 6]))
    leaves = model.vocabulary.leaves[token_ids]
    expected = np.zeros(6)
    for position, (depth, (priors, children)) in product(
        range(6), enumerate(model.tree)
    ):
        node, branch = divmod(int(children[leaves[position]]), maxent.BRANCHES)
        if node >= 0:
            rows = [
                (int(feature) + node + maxent.BRANCHES**depth) % len(model.weights)
                for feature in features[:, position]
            ]
            unnormalized_probs = priors[node] * np.exp(
                model.weights[rows].sum(axis=0, dtype=float)
            )
            expected[position] += math.log(
                unnormalized_probs[branch]
                / unnormalized_probs.sum()
                / priors[node, branch]
            )
    assert maxent.Scorer(model.tree, model.weights).gains(
        features, leaves
    ) == pytest.approx(expected, abs=1e-5)


def test_frequent_tokens_include_common_long_word(spark, monkeypatch):
    monkeypatch.setattr("newsdrift.llm.lm_scoring._MAX_HOT_TOKENS", 3)
    texts = [f"{'x' * 100} {'x' * 100} {'x' * 99}{number % 7}" for number in range(200)]
    fitted = fit_language_model(
        make_documents(spark, texts),
        **SMALL_MODEL_OPTIONS | {"frequent_tokens": 1, "syncs": 1},
    )
    assert fitted.vocabulary.counts.tolist() == [400]
    scores = (
        score_documents(make_documents(spark, texts), fitted).orderBy("doc_id").take(7)
    )
    assert [row[1:4] for row in scores] == [
        compute_expected_score(texts, text) for text in texts[:7]
    ]


def test_context_distinguishes_adjacent_leaves_in_large_vocabulary():
    tree = maxent.build_class_tree(1e6 / np.arange(1, 100_001))
    leaves = np.tile([99_998, 99_999], 100)
    features = maxent.context_features(leaves, np.array([0, len(leaves)]))
    learner = maxent.Learner(tree, np.zeros((2**14, maxent.BRANCHES)), np.zeros(2**14))
    learner.learn(features, leaves)
    scorer = maxent.Scorer(tree, learner.weights)
    assert (scorer.gains(features, leaves) > scorer.gains(features, leaves[::-1]) + 1)[
        2:
    ].all()


def test_leaf_and_weight_counts_scale_with_vocabulary_size(spark):
    fitted = fit_language_model(
        make_documents(spark, [" ".join(f"w{n}" for n in range(20_000))]), syncs=1
    )
    assert len(np.unique(fitted.vocabulary.leaves)) > 20_000
    assert len(fitted.weights) == 2**19


def test_model_is_independent_of_partitioning(spark, training, model):
    refitted = fit_language_model(
        make_documents(spark, training).repartition(3), **SMALL_MODEL_OPTIONS
    )
    assert np.array_equal(refitted.weights, model.weights)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    texts = [row["text"] for row in make_edge_case_rows()]
    scores = score_documents(
        docs, fit_language_model(docs, **SMALL_MODEL_OPTIONS)
    ).collect()
    assert len(scores) == 10 and all(-math.inf < row.score < 0 for row in scores)
    expected = {
        row["doc_id"]: compute_expected_score(texts, row["text"])
        for row in make_edge_case_rows()
    }
    assert {row.doc_id: row[1:4] for row in scores} == expected


def test_handles_empty_input(spark, model):
    assert score_documents(make_documents(spark, []), model).isEmpty()
    untrained = fit_language_model(make_documents(spark, []), **SMALL_MODEL_OPTIONS)
    assert tuple(
        score_documents(make_documents(spark, ["a b"]), untrained).first()
    ) == pytest.approx((0, 3, 0, 0, 0))


def test_builds_large_class_tree_with_low_memory_overhead():
    masses = np.append(1e7 / np.arange(1, 2**17 + 1), np.full(2**19, 0.5))
    tracemalloc.start()
    try:
        tree = maxent.build_class_tree(masses)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    priors = [
        np.where(level.children >= 0, level.shares.take(level.children), 1)
        for level in tree
    ]
    assert np.allclose(
        np.prod(priors, axis=0), masses / masses.sum(), rtol=1e-5, atol=0
    )
    assert peak_bytes < retained_bytes + 32 * 2**20
