"""Quality classifier trained on graded ratings, using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each text a latent score, and ordered thresholds map that
score to grades: `P(grade >= k) = sigmoid(weights . features - threshold_k)`.

Token shapes ("Word," and "WORD!!" become "Aa," and "A!") and repeated word n-grams use the square root of their
relative frequency. Word features are binary, so that an insult is not diluted in a long text; an L1 penalty drives
the weights of uninformative words to zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from newsdrift.llm.batches import (
    list_array,
    sequence_indices,
    release_memory,
    ngram_hashes,
    split_batches,
    text_slices,
    utf8_bytes,
    word_hashes,
)
from newsdrift.llm.frames import hash_sample
from newsdrift.scratch import materialize

_NUM_FEATURES = 2**20
# Number of leading feature indices reserved for token shapes and repetition.
_NUM_STYLE_FEATURES = 2**16
_REPEATED_NGRAM_SIZES = (2, 6)
_BATCH_EXAMPLES = 32
_LEARNING_RATE = 2.0
_DAMPING = 0.5
# L1 penalty on word features: roughly the number of misclassified examples needed for a nonzero weight.
_WORD_PENALTY = 1.0

_LOWERCASE_BYTES = [*range(ord("a"), ord("z") + 1), *range(128, 256)]
_SHAPES = np.arange(256, dtype=np.uint8)
(
    _SHAPES[_LOWERCASE_BYTES],
    _SHAPES[ord("A") : ord("Z") + 1],
    _SHAPES[ord("0") : ord("9") + 1],
) = b"aA0"
_IN_WORD = np.isin(_SHAPES, list(b"aA0"))


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """Fitted model: the training `grades` in ascending order, the `thresholds` between them and the shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def assess(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct of the text's `expected_grade` and its `tail_probability`, `P(grade >= min_grade)`.

        Null, empty or blank text gets the lowest grade and a tail probability of 0. A model trained without
        ratings returns nulls for all other texts.
        """

        @arrow_udf("expected_grade double, tail_probability double")
        def assess_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._assess(texts[row_slice], min_grade)
                    for row_slice in text_slices(texts)
                ]
            )

        return assess_texts(text)

    def _assess(self, texts: pa.Array, min_grade: float) -> pa.StructArray:
        features, values, offsets = hashed_features(texts)
        is_blank = np.diff(offsets) == 0
        expected_grades, tail_probs = np.full((2, len(texts)), np.nan)
        if len(self.grades):
            margins = np.bincount(
                sequence_indices(offsets), self.weights[features] * values, len(texts)
            )
            grade_probs = -np.diff(_tail_probabilities(margins, self.thresholds))
            expected_grades = np.where(
                is_blank, self.grades[0], grade_probs @ self.grades
            )
            tail_probs = grade_probs[:, self.grades >= min_grade].sum(axis=1).clip(0, 1)
        columns = [
            pa.array(column, from_pandas=True)
            for column in (expected_grades, np.where(is_blank, 0.0, tail_probs))
        ]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability"]
        )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    epochs: int = 8,
    min_steps: int = 2500,
) -> OrdinalModel:
    """Fit the model on the full text of up to `max_examples` rated documents, sampled by hash.

    `ratings` has `doc_id` and a numeric `grade`; a document with multiple ratings uses its lowest grade.
    Null ids and grades, blank texts, ratings without a matching document and other columns are ignored.
    Training runs for `epochs` epochs or `min_steps` gradient steps, whichever is longer.
    """
    labels = ratings.select("doc_id", col("grade").cast("double")).dropna()
    labels = (
        labels.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample = hash_sample(materialize(labels), max_examples)
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features, values, offsets = hashed_features(batch["text"])
            feature_columns = {
                "features": list_array(features, offsets),
                "values": list_array(values, offsets),
            }
            yield pa.record_batch(
                {"draw": batch["draw"], "grade": batch["grade"], **feature_columns}
            )

    examples = examples.select(
        xxhash64("doc_id", "text").alias("draw"), "grade", "text"
    )
    examples = examples.mapInArrow(
        featurize, "draw long, grade double, features array<int>, values array<float>"
    )
    examples = examples.filter(F.size("features") > 0).dropDuplicates(["draw"])
    model = _fit_adagrad(examples.toArrow().sort_by("draw"), epochs, min_steps)
    release_memory()
    return model


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` and a `keep` flag for each row, including duplicates.

    A document is kept unless its tail probability is below `min_probability`; see `OrdinalModel.assess`.
    """
    scored = docs.select("doc_id", model.assess("text", min_grade).alias("assessed"))
    return scored.select(
        "doc_id",
        "assessed.*",
        _meets_min_probability(col("assessed"), min_probability).alias("keep"),
    )


def select_by_grade(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that `grade_documents` flags as `keep`, preserving all columns."""
    return docs.filter(
        _meets_min_probability(model.assess("text", min_grade), min_probability)
    )


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode the texts as a sparse CSR matrix of feature indices, values and row offsets."""
    data, offsets = utf8_bytes(texts)
    shapes = _SHAPES.take(data)
    is_run_end = shapes != np.roll(shapes, -1)
    is_run_end[offsets[1:] - 1] = True
    run_ends = np.flatnonzero(is_run_end)
    tokens, token_offsets = word_hashes(
        shapes[run_ends], np.searchsorted(run_ends, offsets)
    )
    words, word_offsets = word_hashes(*utf8_bytes(pc.utf8_lower(texts)), _IN_WORD)
    style_indices = [
        _flat_feature_indices(
            sequence_indices(token_offsets), tokens, _NUM_STYLE_FEATURES
        )
    ]
    for size in _REPEATED_NGRAM_SIZES:
        ngrams, ngram_offsets = ngram_hashes(words, word_offsets, size)
        ngrams = np.sort(
            sequence_indices(ngram_offsets) << 40 | (ngrams >> 24).astype(np.int64)
        )
        repeat_rows = ngrams[1:][ngrams[1:] == ngrams[:-1]] >> 40
        style_indices.append(
            _flat_feature_indices(
                repeat_rows,
                np.full(len(repeat_rows), size, np.uint64),
                _NUM_STYLE_FEATURES,
            )
        )
    word_indices = (
        _flat_feature_indices(
            sequence_indices(word_offsets), words, _NUM_FEATURES - _NUM_STYLE_FEATURES
        )
        + _NUM_STYLE_FEATURES
    )
    flat_indices, counts = np.unique(
        np.concatenate([*style_indices, word_indices]), return_counts=True
    )
    rows, features = np.divmod(flat_indices, _NUM_FEATURES)
    frequencies = (
        counts / np.maximum(np.diff(token_offsets), np.diff(word_offsets))[rows]
    )
    values = np.where(features < _NUM_STYLE_FEATURES, np.sqrt(frequencies), 1)
    return (
        features.astype(np.int32),
        values.astype(np.float32),
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def _flat_feature_indices(
    rows: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> np.ndarray:
    return rows * _NUM_FEATURES + (hashes % n_buckets).astype(np.int64)


def _meets_min_probability(prediction: Column, min_probability: float) -> Column:
    return coalesce(prediction["tail_probability"] >= min_probability, lit(True))


def _tail_probabilities(margins: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Compute `P(grade >= k)` for each margin and grade: 1 for the lowest grade, and 0 above the highest."""
    return 0.5 + 0.5 * np.tanh(
        (margins[:, None] - np.r_[-np.inf, thresholds, np.inf]) / 2
    )


def _ordered_thresholds(params: np.ndarray) -> np.ndarray:
    """Build thresholds from the first threshold and the log gaps, so that gradient steps cannot reorder them."""
    return np.cumsum(np.r_[params[:1], np.exp(params[1:])])


def _fit_adagrad(examples: pa.Table, epochs: int, min_steps: int) -> OrdinalModel:
    """Maximize the penalized likelihood using AdaGrad with dual averaging (Duchi, Hazan and Singer, 2011)."""
    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    grad_sums = np.zeros(_NUM_FEATURES)
    threshold_params = np.zeros(max(len(grades) - 1, 0))
    sq_grad_sums = np.zeros_like(grad_sums)
    threshold_sq_grad_sums = np.ones_like(threshold_params)
    batches = examples.combine_chunks().to_batches(_BATCH_EXAMPLES)
    n_steps = max(epochs * len(batches), min_steps)

    def compute_weights(features: np.ndarray, step: int) -> np.ndarray:
        penalty = (
            (features >= _NUM_STYLE_FEATURES)
            * _WORD_PENALTY
            * (1 + step / max(len(batches), 1))
        )
        grad_sum = grad_sums[features]
        return (
            _LEARNING_RATE
            * (grad_sum - grad_sum.clip(-penalty, penalty))
            / (np.sqrt(sq_grad_sums[features]) + _DAMPING)
        )

    for step in range(n_steps if len(threshold_params) else 0):
        batch_index = step % len(batches)
        batch = batches[batch_index]
        batch_labels = labels[batch_index * _BATCH_EXAMPLES :][:_BATCH_EXAMPLES]
        rows = batch["values"].value_parent_indices().to_numpy()
        values = batch["values"].flatten().to_numpy()
        features = batch["features"].flatten().to_numpy().astype(np.intp)
        thresholds = _ordered_thresholds(threshold_params)
        tail_probs = _tail_probabilities(
            np.bincount(rows, compute_weights(features, step) * values), thresholds
        )
        prob_at_least, prob_above = np.take_along_axis(
            tail_probs, np.c_[batch_labels, batch_labels + 1], axis=1
        ).T

        grads = (1 - prob_at_least - prob_above)[rows] * values
        np.add.at(sq_grad_sums, features, grads**2)
        np.add.at(grad_sums, features, grads)

        gap_grads = (
            1 / np.expm1(np.diff(np.r_[-np.inf, thresholds, np.inf]))[batch_labels]
        )
        lower_grads = np.bincount(
            batch_labels, prob_at_least - 1 - gap_grads, len(grades)
        )[1:]
        upper_grads = np.bincount(batch_labels, prob_above + gap_grads, len(grades))[
            :-1
        ]
        grads = (
            np.cumsum((lower_grads + upper_grads)[::-1])[::-1]
            * np.r_[1, np.exp(threshold_params[1:])]
        )
        threshold_sq_grad_sums += grads**2
        threshold_params += grads / np.sqrt(threshold_sq_grad_sums)
    return OrdinalModel(
        grades,
        _ordered_thresholds(threshold_params),
        compute_weights(np.arange(_NUM_FEATURES), n_steps).astype(np.float32),
    )
