"""Test Order MinHash and banded alignment against brute-force pairwise alignment."""

import random
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsdrift.llm import alignment, near_duplicates
from newsdrift.llm.batches import mix64, lengths_to_offsets
from newsdrift.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    duplicate_classes,
)
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_as_map

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=40)


def lcs_length(left: list, right: list) -> int:
    row = np.zeros(len(right) + 1, int)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (np.asarray(right) == value))
        )
    return row[-1]


def is_similar(left: list, right: list) -> bool:
    return 9 * lcs_length(left, right) >= 4 * (len(left) + len(right))


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        np.array(
            [hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)]
        )
        for words in tokenized
    ]
    clusters = list(range(len(texts)))
    for first, second in combinations(range(len(texts)), 2):
        is_candidate = (
            clusters[first] != clusters[second]
            and np.isin(shingles[first], shingles[second]).mean() >= 0.8
        )
        if is_candidate and is_similar(shingles[first], shingles[second]):
            min_id, max_id = sorted((clusters[first], clusters[second]))
            clusters = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in clusters
            ]
    return dict(enumerate(clusters))


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 6))
def test_banded_alignment_matches_full_lcs(shared, inserted, edit_length):
    left = shared * 3
    right = (
        inserted[:edit_length]
        + (shared * 3)[edit_length:]
        + inserted[edit_length : 2 * edit_length]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_ROWS_PER_BLOCK", 3)
        patch.setattr(alignment, "_NARROWEST_BAND", 1)
        assert alignment.is_aligned(np.array(left), np.array(right), 0.8) == is_similar(
            left, right
        )
        assert alignment.banded_lcs_length(
            np.array(shared), np.array(inserted), 40
        ) == lcs_length(shared, inserted)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 6))
def test_alignment_prefilter_has_no_false_negatives(shared, inserted, edit_length):
    text = [*range(4, 24), *shared]
    texts = [
        text,
        inserted[:edit_length] + text,
        text[edit_length:] + inserted[:edit_length],
        text[::-1],
    ]
    left_ids, right_ids = np.array(list(permutations(range(4), 2))).T
    is_candidate = alignment.may_align(
        np.concatenate(texts),
        lengths_to_offsets([*map(len, texts)]),
        left_ids,
        right_ids,
        0.8,
    )
    assert all(
        is_candidate[
            [
                is_similar(texts[left], texts[right])
                for left, right in zip(left_ids, right_ids)
            ]
        ]
    )
    assert not is_candidate[(left_ids == 0) & (right_ids == 3)].any()


def test_sketches_are_sensitive_to_order_and_repetition():
    def compute_collision_rate(left: np.ndarray, right: np.ndarray) -> float:
        offsets = np.array([0, len(left), len(left) + len(right)])
        keys = (
            OrderMinHash(sketches=2000).sketch(np.r_[left, right], offsets).to_pylist()
        )
        return np.mean(np.equal(*keys))

    hashes = mix64(np.arange(1000, dtype=np.uint64))
    assert compute_collision_rate(hashes, hashes[:800]) == pytest.approx(
        0.8**4, abs=0.04
    )
    assert compute_collision_rate(hashes, hashes[::-1]) == 0
    assert compute_collision_rate(hashes, np.r_[hashes, hashes]) < 0.15


def test_clusters_match_brute_force_pairwise_alignment(spark):
    rng = random.Random(3)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    rotated = " ".join(base.split()[60:] + base.split()[:60])
    variants = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(60)]
    texts = [
        *edit_chain,
        *variants,
        *(apply_random_edits(rng, text, 1) for text in variants[:30]),
        rotated,
        base.upper(),
    ]
    texts += [f"{generate_text(rng, rng.randrange(25))} {passage}" for _ in range(60)]
    texts += [generate_text(rng, 50) for _ in range(20)] + [
        "la " * 100,
        "la " * 90,
        "la " * 50,
    ]
    rng.shuffle(texts)

    expected = brute_force_clusters(texts)
    assert 40 < len(set(expected.values())) < 120
    assert (
        collect_as_map(
            duplicate_classes(make_documents(spark, texts)), "doc_id", "class_id"
        )
        == expected
    )


def test_clusters_boilerplate_texts_with_linear_number_of_alignments(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_verified = near_duplicates._verified
    alignment_counts = []
    passages = [generate_text(rng, 40) for _ in range(8)]

    def count_pairs(candidates, *args):
        alignment_counts[-1] += candidates.distinct().count()
        return original_verified(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_pairs)
    for n_texts in (200, 400):
        texts = [
            " ".join(order)
            for order in rng.sample(list(permutations(passages)), n_texts)
        ]
        copies = [apply_random_edits(rng, text, 6) for text in texts[:40]]
        alignment_counts.append(0)
        clusters = collect_as_map(
            duplicate_classes(make_documents(spark, texts + copies)),
            "doc_id",
            "class_id",
        )
        assert clusters == {doc_id: doc_id % n_texts for doc_id in range(n_texts + 40)}
    assert (
        alignment_counts[1] < 2.5 * alignment_counts[0]
        and alignment_counts[1] < 60 * 440
    ), alignment_counts


def test_finds_all_similar_pairs_when_many_clusters_share_all_rare_shingles(spark):
    rng, minhash = random.Random(7), OrderMinHash()
    passage = generate_text(rng, 200)
    sequences = near_duplicates._shingle_sequences(
        make_documents(spark, [f"{passage} end{n}" for n in range(30)]), minhash
    )
    rare_shingles = near_duplicates._rare_shingles(
        sequences.withColumn("star", sequences.doc_id), minhash.threshold
    )
    candidates = near_duplicates._pairs_across_classes(
        rare_shingles.withColumn("class_id", rare_shingles.doc_id), sequences, minhash
    )
    assert {tuple(sorted(row[:2])) for row in candidates.collect()} == set(
        combinations(range(30), 2)
    )


def test_clusters_unspaced_texts_and_counts_links(spark):
    rng = random.Random(6)
    text, unrelated_text = (
        "".join(
            rng.choices(
                [chr(code_point) for code_point in range(0x4E00, 0x5000)], k=2000
            )
        )
        for _ in range(2)
    )
    clusters = duplicate_classes(
        make_documents(
            spark, [text, f"{text[:900]}改{text[901:]}", text, unrelated_text]
        )
    )
    assert sorted(map(tuple, clusters.drop("keep").collect())) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 0, 1),
        (3, 3, 0),
    ]


def test_compares_long_texts_without_truncation(spark):
    rng = random.Random(4)
    prefix = generate_text(rng, 30_000)
    texts = [
        f"{prefix} {generate_text(rng, 10_000)}",
        f"{prefix} {generate_text(rng, 10_000)}",
    ]
    clusters = duplicate_classes(
        make_documents(spark, [*texts, apply_random_edits(rng, texts[1], 500)])
    )
    assert collect_as_map(clusters, "doc_id", "class_id") == {0: 0, 1: 1, 2: 1}


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_as_map(deduplicated, "doc_id", "class_id") == dict.fromkeys(
        [0, 3, 5, 6, 7], "extra"
    )


def test_empty_input_returns_no_rows(spark):
    assert duplicate_classes(make_documents(spark, [])).isEmpty()
