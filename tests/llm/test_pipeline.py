"""Tests for the corpus pipeline on synthetic data with injected quality issues."""

import random
from collections import Counter
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from newsdrift.llm.near_duplicates import OrderMinHash, drop_near_duplicates
from newsdrift.schemas import INT, LONG, build_schema
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_packing import reference_token_ids
from tests.support import collect_as_map, write_rows

LABELS = build_schema(doc_id=LONG, quality=INT, toxic=INT)

# Edge-case doc IDs retained by each stage. The quality check skips the two unusual texts, 6 and 7, whose grades are unspecified.
EXPECTED_EDGE_CASE_IDS = {
    "quality": [3, 3, 4, 5, None],
    "near_duplicates": [0, 3, 5, 6, 7],
    "decontamination": [0, 1, 2, 3, 3, 4, 5, 6, 7, None],
    "secrets": [0, 1, 2, 3, 3, 4, 5, 6, 7, None],
    "packing": [0, 1, 2, 3, 3, 4, 5, 6, 7, None],
}


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write the input tables and return their directory and the expected output texts. The insult and password are synthetic."""
    rng = random.Random(24)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_text(rng, rng.choice([30, 200, 1500])) for _ in range(200)]
    benchmark_text = generate_text(rng, 25)
    low_quality_texts = [generate_text(rng, 50).replace(" ", "$$$ ") for _ in range(60)]
    toxic_texts = [f"{generate_text(rng, 80)} dunce" for _ in range(60)]
    original_text = generate_text(rng, 300)
    filler = generate_text(rng, 50)
    texts_to_drop = [
        clean_texts[0],
        apply_random_edits(rng, original_text, 3),
        f"{generate_text(rng, 90)} {benchmark_text}",
    ]
    texts = [
        *clean_texts,
        *low_quality_texts,
        *toxic_texts,
        original_text,
        f"{filler} password=madeup {filler[::-1]}",
        *texts_to_drop,
    ]

    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": n, "quality": int(not 200 <= n < 260), "toxic": int(n >= 260)}
        for n in range(320)
        if n % 4
    ]
    write_rows(data_dir / "documents.parquet", DOCUMENTS, rows)
    write_rows(data_dir / "labels.parquet", LABELS, labels)
    write_rows(
        data_dir / "benchmark.parquet",
        BENCHMARK,
        [{"item_id": 1, "text": benchmark_text}],
    )
    return str(data_dir), dict(enumerate(clean_texts)) | {
        320: original_text,
        321: f"{filler} password=[REDACTED] {filler[::-1]}",
    }


def test_pipeline_packs_only_clean_documents(spark, planted, tmp_path):
    data_dir, expected = planted
    tokens_by_doc = {}
    original_conf = spark.conf.getAll
    for piece in (
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
        .orderBy("doc_id", "piece")
        .collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert spark.conf.getAll == original_conf
    assert tokens_by_doc.keys() == expected.keys()
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in expected.items()
    }

    redacted_df = spark.read.parquet(f"{tmp_path}/out/secrets")
    assert redacted_df.schema == DOCUMENTS
    assert collect_as_map(redacted_df, "doc_id", "n_chars") == {
        doc_id: len(text) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    docs = make_edge_case_documents(spark)
    result_df = stage(spark, docs, planted[0])
    assert name == "packing" or result_df.dtypes == docs.dtypes
    per_doc_df = result_df.filter("piece = 0") if name == "packing" else result_df
    actual_ids = [
        row.doc_id
        for row in per_doc_df.collect()
        if name != "quality" or row.doc_id not in (6, 7)
    ]
    assert Counter(actual_ids) == Counter(EXPECTED_EDGE_CASE_IDS[name])
    assert stage(spark, make_documents(spark, []), planted[0]).isEmpty()


def test_deduplicates_when_all_documents_hash_to_one_bucket(
    spark, planted, monkeypatch
):
    class SingleBucketMinHash(OrderMinHash):
        def sketch(self, shingles, offsets):
            return pa.array([[0]] * (len(offsets) - 1))

    monkeypatch.setattr(
        corpus_pipeline,
        "drop_near_duplicates",
        partial(drop_near_duplicates, method=SingleBucketMinHash()),
    )
    rng = random.Random(25)
    orderings = list(permutations(generate_text(rng, 40) for _ in range(7)))
    texts = [" ".join(ordering) for ordering in rng.sample(orderings, 120)]
    docs = make_documents(
        spark, [*texts, *(apply_random_edits(rng, text, 3) for text in texts[:30])]
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each(spark, docs, planted[0])
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(120))
