"""Tests for corpus queries on the test dataset, using reference SQL where possible and held-out rows otherwise."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from newsdrift.llm import queries, statements
from tests.llm.test_packing import assert_contiguous_packing, reference_token_ids
from tests.support import assert_same_rows, get_test_data_dir, collect_rows

STATEMENTS = {
    queries.nearest_vectors: statements.TOP_INNER_PRODUCTS_SQL,
    queries.url_verdicts: statements.LONGEST_MATCHING_RULES_SQL,
    queries.benchmark_leaks: statements.CONTAINED_ITEMS_SQL,
    queries.shard_manifest: statements.DOCUMENT_SIZES_SQL,
    queries.secret_report: statements.PLAINTEXT_SECRET_COUNTS_SQL,
    queries.best_matching_documents: statements.TOP_BM25_SCORES_SQL,
    queries.exact_copies: statements.EXACT_DUPLICATE_GROUPS_SQL,
}


@pytest.fixture(scope="module")
def data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(data) -> pd.DataFrame:
    return pd.read_parquet(f"{data}/documents.parquet")


def in_fold(doc_ids: pd.Series, fold: int, num_folds: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in doc_ids]


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages", "benchmark"):
            connection.read_parquet(f"{data}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(STATEMENTS[query])
        columns = result.columns
        expected = [dict(zip(columns, row)) for row in result.fetchall()]
    assert expected
    assert_same_rows(collect_rows(query(spark, data).select(*columns)), expected)


def test_quality_predictions_match_labels(spark, data):
    predictions = (
        queries.quality_grades(spark, data)
        .toPandas()
        .merge(pd.read_parquet(f"{data}/labels.parquet"))
    )
    assert (
        predictions["keep"]
        == ((predictions["quality"] == 1) & (predictions["toxic"] == 0))
    ).mean() > 0.95


def test_exact_duplicates_share_a_cluster(spark, data, docs):
    clusters = queries.near_duplicate_classes(spark, data).toPandas().merge(docs)
    assert (
        len(clusters) == len(docs)
        and clusters.groupby("text")["class_id"].nunique().max() == 1
    )
    assert (
        0.85 * len(docs)
        < clusters["keep"].sum()
        == clusters["class_id"].nunique()
        < docs["text"].nunique()
    )


def test_packed_checksums_match_reference_token_ids(spark, data, docs):
    tokens_by_doc = {
        doc.doc_id: np.array([*reference_token_ids(doc.text), 0], "<u4")
        for doc in docs.itertuples()
    }
    pieces = queries.packed_pieces(spark, data).collect()
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert all(
        zlib.crc32(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
        == piece.ids_crc32
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) < 1.005 * total_tokens / 2048
    assert_contiguous_packing(pieces, 2048)


def test_predicts_languages_for_held_out_documents(spark, data, docs):
    predictions = queries.predicted_languages(spark, data).toPandas().merge(docs)
    assert predictions["held_out"].tolist() == in_fold(predictions["doc_id"], 2, 4)
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() > 0.95


def test_context_improves_held_out_likelihood(spark, data):
    scores = queries.text_likelihoods(spark, data).toPandas()
    held_out = scores[scores["held_out"]]
    assert scores["held_out"].tolist() == in_fold(scores["doc_id"], 1, 5)
    assert set(scores["train_tokens"]) == {
        scores["n_tokens"].sum() - held_out["n_tokens"].sum()
    }
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.9
