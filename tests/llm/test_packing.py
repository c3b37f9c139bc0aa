"""Tests for token ID parity with the reference tokenizer and lossless sequence packing."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsdrift.llm.encoder import Encoder
from newsdrift.llm.packing import assemble_sequences, place_pieces
from newsdrift.llm.packing_plan import best_fit, plan_sequences
from newsdrift.llm.tokens import DEFAULT_TOKENIZER, tokenize_and_chunk
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\x1c\x85\u00a0\u2003\u3000'",
    "  ",
    "'s",
    "word",
    "42",
    "é",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@cache
def encoders(name: str = DEFAULT_TOKENIZER) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def assert_contiguous_packing(pieces: list, capacity: int) -> None:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference(name, texts):
    ids, offsets = encoders(name)[0].encode(pa.array(["skipped", *texts])[1:])
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_token_ids_match_reference_for_all_two_byte_characters():
    text = " ".join(
        f"a{character}1{character}{character} {character}."
        for character in map(chr, range(0x800))
    )
    assert encoders()[0].encode(pa.array([text]))[0].tolist() == reference_token_ids(
        text
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_exactly_once(length_counts):
    assigned_counts = Counter()
    for pattern in plan_sequences(length_counts, 30):
        assert (
            sum(length * count for length, count in pattern.contents)
            == 30 - pattern.free
            <= 30
        )
        for length, count in pattern.contents:
            assigned_counts[length] += count * pattern.sequences
    assert assigned_counts == length_counts


def test_small_plans_are_near_optimal():
    @cache
    def min_sequences(lengths: tuple[int, ...], free_capacity: int) -> int:
        remaining_by_length = {
            length: lengths[:i] + lengths[i + 1 :] for i, length in enumerate(lengths)
        }
        candidates = [
            (
                min_sequences(rest, free_capacity - n)
                if n <= free_capacity
                else 1 + min_sequences(rest, 12 - n)
            )
            for n, rest in remaining_by_length.items()
        ]
        return min(candidates, default=0)

    optimality_gaps = Counter(
        sum(pattern.sequences for pattern in plan_sequences(Counter(lengths), 12))
        - min_sequences(lengths, 0)
        for lengths in combinations_with_replacement(range(1, 10), 6)
    )
    assert (
        set(optimality_gaps) <= {0, 1}
        and optimality_gaps[0] > 0.99 * optimality_gaps.total()
    )


def test_exact_fit_packing_uses_fewer_sequences_than_best_fit():
    length_counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sum(pattern.sequences for pattern in best_fit(length_counts, 100)) == 11
    assert sum(pattern.sequences for pattern in plan_sequences(length_counts, 100)) == 9
    with pytest.raises(ValueError, match="between 1 and 50"):
        plan_sequences(length_counts, 50)


def test_packing_round_trips_with_near_optimal_sequence_count(spark):
    rng = random.Random(14)
    texts = [generate_text(rng, int(rng.expovariate(1 / 25))) for _ in range(600)]
    packed_df = place_pieces(tokenize_and_chunk(make_documents(spark, texts), 128), 128)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect())
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 128
        )
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()

    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert_contiguous_packing(pieces, 128)
    assert len(sequences) <= 1.01 * sum(map(len, tokens_by_doc.values())) / 128 + 1
    assert sorted(place_pieces(packed_df.repartition(3), 128).collect()) == pieces


def test_handles_edge_case_rows(spark):
    pieces = place_pieces(
        with_conflicting_columns(
            tokenize_and_chunk(make_edge_case_documents(spark), 2048)
        ),
        2048,
    ).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(reference_token_ids(row["text"])) + 1 for row in make_edge_case_rows()
    )
    assert {piece["rank"] for piece in pieces} == {"extra"}
    assert_contiguous_packing(pieces, 2048)


def test_handles_empty_input(spark):
    assert place_pieces(tokenize_and_chunk(make_documents(spark, []), 8), 8).isEmpty()
