"""Tests for the ordinal quality classifier, including evaluation on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from newsdrift.llm.quality import (
    fit_ordinal_model,
    grade_documents,
    hashed_features,
    select_by_grade,
)
from newsdrift.schemas import INT, LONG, build_schema
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_as_map

RATINGS = build_schema(doc_id=LONG, grade=INT)
GRADES = (1, 2, 3, 5)


def generate_graded_text(rng: random.Random, grade: int) -> str:
    """Generate synthetic text for a grade: toxic (1), all caps (2), repetitive (3) or clean (5)."""
    text = generate_text(rng, rng.choice([20, 60, 400]))
    return {
        1: f"{text} dunce",
        2: text.upper().replace(" ", "!! "),
        3: f"{text[:60]} " * 8,
        5: text,
    }[grade]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(10)
    docs = make_documents(
        spark, [generate_graded_text(rng, GRADES[doc_id % 4]) for doc_id in range(800)]
    )
    return docs, make_dataframe(
        spark,
        RATINGS,
        [{"doc_id": doc_id, "grade": GRADES[doc_id % 4]} for doc_id in range(600)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_ordinal_model(*corpus, max_examples=500)


def test_predicts_grades_for_held_out_documents(corpus, model):
    predictions = grade_documents(
        corpus[0].where("doc_id >= 600"), model, min_grade=3
    ).toPandas()
    true_grades = np.take(GRADES, predictions["doc_id"] % 4)
    assert tuple(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    assert np.abs(predictions["expected_grade"] - true_grades).mean() < 0.15
    assert (predictions["keep"] == (true_grades >= 3)).mean() > 0.97


def test_expected_grade_is_weighted_sum_of_tail_probabilities(corpus, model):
    rows = (
        corpus[0]
        .limit(20)
        .select(*(model.assess("text", grade) for grade in GRADES))
        .collect()
    )
    for predictions in rows:
        weighted_sum = np.diff([0, *GRADES]) @ [
            prediction.tail_probability for prediction in predictions
        ]
        assert predictions[0].expected_grade == pytest.approx(weighted_sum)


def test_fit_approximately_maximizes_log_likelihood(corpus, model):
    def log_likelihood(scale: float, shift: float) -> float:
        prob_at_least = 1 / (
            1 + np.exp(model.thresholds + shift - scale * margins[:, None])
        )
        return np.log(
            -np.diff(prob_at_least, prepend=1, append=0)[
                np.arange(600), np.arange(600) % 4
            ]
        ).mean()

    scored_df = (
        corpus[0]
        .where("doc_id < 600")
        .select("text", model.assess("text", 3)["tail_probability"].alias("tail"))
    )
    texts, tail_probabilities = scored_df.toArrow().columns
    sparse_features = (hashed_features(pa.array([text])) for text in texts.to_pylist())
    margins = np.array(
        [
            model.weights[features].astype(float) @ values
            for features, values, _ in sparse_features
        ]
    )
    assert tail_probabilities.to_pylist() == pytest.approx(
        1 / (1 + np.exp(model.thresholds[1] - margins)), abs=1e-5
    )
    perturbed_log_likelihoods = [
        log_likelihood(*params) for params in [(0.5, 0), (2, 0), (1, -2), (1, 2)]
    ]
    assert log_likelihood(1, 0) > max(-0.1, *perturbed_log_likelihoods)


def test_training_uses_all_examples_with_minimal_steps(spark):
    docs = make_documents(
        spark,
        [
            f"{'!' * (number % 2)}{f'{number:b}'.replace('0', 'a')}"
            for number in range(1, 200)
        ],
    )
    ratings = make_dataframe(
        spark,
        RATINGS,
        [{"doc_id": doc_id, "grade": doc_id % 2} for doc_id in range(199)],
    )
    features, _, _ = hashed_features(docs.toArrow()["text"].combine_chunks())
    assert (
        fit_ordinal_model(docs, ratings, epochs=1, min_steps=1)
        .weights[features[features < 2**16]]
        .all()
    )


def test_model_is_independent_of_partitioning(corpus, model):
    refitted_model = fit_ordinal_model(
        *(df.repartition(3) for df in corpus), max_examples=500
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    filtered_df = select_by_grade(docs, model, min_grade=2)
    assert filtered_df.columns == docs.columns
    assert [
        row.doc_id
        for row in filtered_df.where("doc_id IS NULL OR doc_id < 6").collect()
    ] == [3, 4, 5, 3, None]
    assert {row[1:] for row in grade_documents(docs.limit(3), model, 1).collect()} == {
        (1, 0, False)
    }
    assert grade_documents(docs.limit(0), model, 1).isEmpty()


@pytest.mark.parametrize(
    ("grades", "expected"),
    [([], None), ([None, 4, 7], 4)],
    ids=["no rating", "one grade"],
)
def test_keeps_documents_when_trained_on_fewer_than_two_grades(spark, grades, expected):
    ratings = make_dataframe(
        spark,
        RATINGS,
        [
            {"doc_id": doc_id, "grade": grade}
            for doc_id in (3, None)
            for grade in grades
        ],
    )
    docs = make_edge_case_documents(spark)
    graded_df = grade_documents(
        docs.where("doc_id = 4"),
        fit_ordinal_model(docs, with_conflicting_columns(ratings)),
        min_grade=4,
    )
    assert collect_as_map(graded_df, "keep", "expected_grade") == {True: expected}
