"""Tests for baseline model persistence and inference."""

import math
from statistics import fmean

import pytest
from pyspark.ml import Pipeline

from newsdrift.operators.baseline import fit_next_day
from newsdrift.plans.predictions import apply_baseline, fit_baseline, predict_entries
from newsdrift.queries.catalog import load_sql
from newsdrift.queries.models import grade_saved_predictions, predict_with_saved_model
from newsdrift.queries.views import model
from newsdrift.schemas import DOUBLE, build_schema
from newsdrift.sources.inputs import read_dataset
from newsdrift.sources.models import FittedModel, load_model, save_model
from tests.support import (
    make_article,
    assert_same_rows,
    entry,
    make_dataframe,
    collect_rows,
    query_duckdb_rows,
    write_data_dir,
)

EXAMPLES = build_schema(sentiment=DOUBLE, ret_1d=DOUBLE)


def make_examples(spark, *rows: tuple[float, float | None]):
    return make_dataframe(
        spark, EXAMPLES, [dict(zip(EXAMPLES.names, row)) for row in rows]
    )


@pytest.fixture(scope="module")
def fitted(spark) -> FittedModel:
    return fit_baseline(
        make_examples(
            spark, (0.5, 0.1), (0.5, 0.2), (0.25, 0.0), (-0.5, -0.1), (0.9, None)
        )
    )


def test_saved_model_matches_reference_fit_and_scores_unseen_mentions(spark, data_dir):
    predictions = collect_rows(predict_with_saved_model(spark, data_dir))
    mentions = [
        {name: row[name] for name in ("url", "ticker", "published_at", "sentiment")}
        for row in predictions
    ]
    assert mentions
    assert_same_rows(
        mentions, query_duckdb_rows(data_dir, load_sql("unseen_entry_mentions"))
    )

    reference_fit = fit_next_day(model(spark, data_dir))
    ((n_train, slope, intercept),) = {
        (row["n_train"], row["coefficient"], row["intercept"]) for row in predictions
    }
    assert (n_train, slope, intercept) == pytest.approx(
        (reference_fit.n, reference_fit.coefficient, reference_fit.intercept), abs=1e-5
    )
    for row in predictions:
        assert row["probability"] == pytest.approx(
            1 / (1 + math.exp(-slope * row["sentiment"] - intercept)), abs=1e-12
        )
        assert row["predicted"] == (row["probability"] > 0.5)


def test_evaluation_metrics_match_reference_fit_on_sql_outcomes(spark, data_dir):
    metrics_by_day = {
        row.pop("day"): row
        for row in collect_rows(grade_saved_predictions(spark, data_dir))
    }
    reference_fit = fit_next_day(model(spark, data_dir))
    outcomes = query_duckdb_rows(data_dir, load_sql("unseen_mention_outcomes"))
    assert metrics_by_day.keys() == {row["day"] for row in outcomes}

    def predict_probability(row: dict) -> float:
        return 1 / (
            1
            + math.exp(
                -reference_fit.coefficient * row["sentiment"] - reference_fit.intercept
            )
        )

    for day, metrics in metrics_by_day.items():
        day_rows = [row for row in outcomes if row["day"] == day]
        labeled_predictions = [
            (predict_probability(row), row["went_up"])
            for row in day_rows
            if row["went_up"] is not None
        ]
        metric_values = zip(
            *(
                ((p > 0.5) == label, p, label, (p - label) ** 2)
                for p, label in labeled_predictions
            )
        )
        means = list(map(fmean, metric_values)) or [None] * 4
        assert list(metrics.values()) == pytest.approx(
            [len(day_rows), len(labeled_predictions), *means], abs=1e-5
        )


def test_loaded_model_reproduces_predictions_without_refitting(
    spark, fitted, tmp_path, monkeypatch
):
    monkeypatch.setattr(Pipeline, "fit", None)
    save_model(spark, f"{tmp_path}/model", fitted)
    tables = {
        "feeds": [{"feed_seq": 1, "name": "Wire", "url": ""}],
        "feed_entries": [
            entry(1, "new", title="Alpha is good"),
            entry(2, "stored", title="Alpha"),
            entry(3, "quiet"),
        ],
        "universe": [{"ticker": "A", "aliases": ["Alpha"]}],
        "lexicon": [{"token": "good", "valence": 1.0}],
    }
    data_dir = write_data_dir(
        tmp_path, only_given=True, articles=[make_article(1, url="stored")], **tables
    )
    input_paths = (f"{data_dir}/{name}.parquet" for name in tables)
    assert predict_entries(
        spark, f"{tmp_path}/model", *input_paths, data_dir, f"{tmp_path}/out"
    ) == {"predicted": 1}

    expected = apply_baseline(fitted, make_examples(spark, (0.25, None)).drop("ret_1d"))
    assert (
        read_dataset(spark, f"{tmp_path}/out").select(*expected.columns).collect()
        == expected.collect()
    )
    assert expected.first().n_train == 4


def test_load_model_rejects_incomplete_or_corrupt_saves(spark, fitted, tmp_path):
    fitted.pipeline.save(f"{tmp_path}/fit-of-a-stopped-save")
    with pytest.raises(FileNotFoundError, match="No completely saved model"):
        load_model(spark, str(tmp_path))

    assert save_model(spark, str(tmp_path), fitted) == 1
    for weights_file in tmp_path.rglob("*.parquet"):
        weights_file.write_bytes(b"made-up damage")
    with pytest.raises(FileNotFoundError, match="missing or damaged"):
        load_model(spark, str(tmp_path))
    assert save_model(spark, str(tmp_path), fitted) == 2
    assert load_model(spark, str(tmp_path)).n_train == 4


def test_single_class_model_predicts_nulls(spark, tmp_path):
    save_model(
        spark,
        str(tmp_path),
        fit_baseline(make_examples(spark, (0.5, 0.1), (-0.5, 0.2))),
    )
    predictions = apply_baseline(
        load_model(spark, str(tmp_path)), make_examples(spark, (0.5, None))
    )
    assert tuple(predictions.first())[2:] == (2, None, None, None, None)
