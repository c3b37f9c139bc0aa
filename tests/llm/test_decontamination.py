"""Test SimHash windows, the Hamming index and verified matches against pure Python reference implementations."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from newsdrift.llm.decontamination import (
    MAX_PART_WORDS,
    benchmark_matches,
    drop_contaminated,
)
from newsdrift.llm.queries import benchmark_leaks
from newsdrift.llm.simhash import block_flip_masks, hamming_blocks, window_fingerprints
from newsdrift.schemas import INT, LONG, build_schema
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_as_map, get_query_plan, write_rows


def make_benchmark(spark, texts: list[str | None]):
    return make_dataframe(
        spark,
        BENCHMARK,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)],
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def bitwise_majority(hashes: list[int]) -> int:
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_fingerprint_is_bitwise_majority_of_window_hashes(spark):
    rng, sizes = random.Random(5), [1, 5, 6, 12, 35]
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(40)]
    rows = [{"start": start, "hashes": hashes} for start in range(40)]
    windows = window_fingerprints(
        make_dataframe(spark, build_schema(start=INT, hashes=ArrayType(LONG)), rows),
        sizes,
    ).collect()

    assert {(row.start, row["size"]): row.fingerprint for row in windows} == {
        (start, size): to_signed_int64(bitwise_majority(hashes[start : start + size]))
        for size in sizes
        for start in range(41 - size)
    }


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_hamming_blocks_match_all_fingerprints_within_radius(spark, radius):
    rng = random.Random(6)
    differences = {
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(64), radius)))
        for _ in range(500)
    }
    windows = make_dataframe(
        spark,
        build_schema(size=INT, fingerprint=LONG),
        [{"size": 0, "fingerprint": d} for d in differences],
    )
    matches = hamming_blocks(windows).where(
        (col("block") % 2**16).isin(block_flip_masks(radius))
    )
    assert {row.fingerprint for row in matches.collect()} == differences


def test_finds_all_copies_at_correct_offsets_without_false_positives(spark):
    rng = random.Random(7)
    items = [
        generate_text(rng, length) for length in [*range(5, 41), 59, MAX_PART_WORDS]
    ]
    texts, expected = [], {}
    for item_id, item in enumerate(items):
        for offset in range(9):
            expected[len(texts)] = (item_id, offset, len(item.split()), 0, 1.0)
            copy = item.upper().replace(" ", ",\n") if offset % 2 else item
            texts.append(
                f"{generate_text(rng, offset)} ({copy}) {generate_text(rng, offset % 3 * 20)}"
            )
        words = item.split()
        texts += [
            " ".join(words[::-1]),
            " ".join(words[: len(words) // 2]),
            generate_text(rng, 200),
        ]

    matches = benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert {row.doc_id: row[1:] for row in matches.collect()} == expected
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(matches)
    )


def test_edited_copy_similarities_match_brute_force(spark):
    def compute_shingle_weights(words: list[str]) -> Counter:
        shingles = Counter(
            " ".join(words[start : start + 5]) for start in range(len(words) - 4)
        )
        return Counter(
            {shingle: count * len(shingle) for shingle, count in shingles.items()}
        )

    def compute_fingerprint(words: list[str]) -> int:
        return bitwise_majority(
            [
                xxhash.xxh64_intdigest(word.upper().encode(), seed=42)
                for word in words[:40]
            ]
        )

    def get_candidate_weights(copy: list[str], margin: int) -> list[Counter]:
        return [
            compute_shingle_weights(
                copy[max(start - offset - margin, 0) : start - offset + 50 + margin]
            )
            for start in (0, 8, 10)
            for offset in range(11)
            if (
                compute_fingerprint(copy[start:]) ^ compute_fingerprint(item[offset:])
            ).bit_count()
            <= 7
        ]

    def compute_max_similarity(copy: list[str]) -> float:
        return max(
            (
                (compute_shingle_weights(item) & candidate).total()
                / compute_shingle_weights(item).total()
                for candidate in get_candidate_weights(copy, 8)
            ),
            default=0,
        )

    def is_near_duplicate(copy: list[str]) -> bool:
        return any(
            (compute_shingle_weights(item) & candidate).total()
            / (compute_shingle_weights(item) | candidate).total()
            >= 0.8
            for candidate in get_candidate_weights(copy, 0)
        )

    item = generate_text(random.Random(8), 42).split()
    item += item[:8]
    copies = [
        [*item[:position], "changed", *item[position + 1 :]] for position in range(50)
    ]
    copies += [[*copy[:25], "again", *copy[26:]] for copy in copies]
    expected = {
        doc_id: similarity
        for doc_id, similarity in enumerate(map(compute_max_similarity, copies))
        if similarity >= 0.8
    }
    matches = benchmark_matches(
        make_documents(spark, list(map(" ".join, copies))),
        make_benchmark(spark, [" ".join(item)]),
    )
    near_duplicate_ids = {
        doc_id for doc_id, copy in enumerate(copies) if is_near_duplicate(copy)
    }
    assert 30 < len(near_duplicate_ids) < 70
    assert near_duplicate_ids < set(expected) < set(range(len(copies)))
    assert collect_as_map(matches, "doc_id", "similarity") == pytest.approx(expected)


def test_finds_single_edit_and_truncated_copies(spark):
    words = [f"word{number}" for number in range(38)]
    # Synthetic edited copies of the benchmark item.
    copies = [
        [*words[:31], "changed", *words[32:]],
        [*words[:31], "added", *words[31:]],
        [*words[:31], *words[32:]],
        words[:33],
        words[:28],
    ]
    texts = [" ".join([*copy, *["other"] * 20]) for copy in copies]
    matches = benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, [" ".join(words)])
    )
    assert collect_as_map(matches, "doc_id", "item_id") == {0: 0, 1: 0, 2: 0, 3: 0}


def test_matches_short_unspaced_and_long_items_consistently(spark, tmp_path):
    rng = random.Random(10)
    long_items = [
        generate_text(rng, length).split()
        for length in (MAX_PART_WORDS, MAX_PART_WORDS + 1, 5000)
    ]
    items = [
        "Who wrote the Iliad?",
        "Photosynthesis",
        "中国的首都是哪个城市？",
        *map(" ".join, long_items),
    ]
    texts = [
        f"{generate_text(rng, 9)} {item} {generate_text(rng, 9)}" for item in items
    ]
    texts[2] = f"请回答{items[2]}答案是北京"
    texts += [
        "Who wrote the Odyssey?",
        *(" ".join(words[: len(words) // 2 + 1]) for words in long_items),
    ]
    write_rows(
        tmp_path / "documents.parquet",
        DOCUMENTS,
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    write_rows(
        tmp_path / "benchmark.parquet",
        BENCHMARK,
        [{"item_id": n, "text": text} for n, text in enumerate(items)],
    )
    leaks = benchmark_leaks(spark, str(tmp_path)).select(
        "doc_id", "item_id", "similarity"
    )
    assert sorted(map(tuple, leaks.collect())) == [
        (item_id, item_id, 1.0) for item_id in range(len(items))
    ]


def test_finds_truncated_copies_at_end_of_document(spark):
    rng = random.Random(11)
    items = [
        [f"w{rng.randrange(10**5, 10**6)}" for _ in range(length)]
        for length in range(28, 60)
    ]
    texts = [
        " ".join([generate_text(rng, offset), *item[: round(0.86 * len(item))]])
        for item in items
        for offset in range(20, 28)
    ]
    matches = benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, list(map(" ".join, items)))
    )
    assert matches.count() >= 0.9 * len(texts)


def test_benchmark_above_broadcast_limit_returns_same_matches(spark, monkeypatch):
    monkeypatch.setattr("newsdrift.limits.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("newsdrift.llm.decontamination._MAX_BROADCAST_BYTES", 0)
    rng = random.Random(9)
    items = [generate_text(rng, 11) for _ in range(20)]
    matches = benchmark_matches(
        make_documents(spark, items), make_benchmark(spark, items)
    )
    assert collect_as_map(matches, "doc_id", "item_id") == {
        doc_id: doc_id for doc_id in range(20)
    }


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = make_edge_case_documents(spark)
    long_text_suffix = " ".join(rows[5]["text"].split()[-130:])
    items = with_conflicting_columns(
        make_benchmark(
            spark,
            [
                None,
                "",
                "?!",
                "43",
                long_text_suffix,
                rows[-1]["text"],
                rows[-1]["text"],
            ],
        )
    )
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    assert sorted(row.doc_id for row in decontaminated.select("doc_id").collect()) == [
        0,
        1,
        2,
        3,
        3,
        4,
        6,
        7,
    ]


def test_handles_empty_input(spark):
    text = "one two three four five"
    assert benchmark_matches(
        make_documents(spark, []), make_benchmark(spark, [text])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, [text]), make_benchmark(spark, [])
        ).count()
        == 1
    )
