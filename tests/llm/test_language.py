"""Test language identification filters on held-out texts."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from newsdrift.llm.language import fit_language_filters
from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_dataframe


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(15)
    languages = list(SYLLABLES)
    # Add label noise: one label in twenty is chosen at random.
    labels = [
        (lang, lang if i % 20 else rng.choice(languages))
        for i, lang in enumerate(languages * 100)
    ]
    rows = [
        {"text": generate_text(rng, 80, lang), "lang": label} for lang, label in labels
    ]
    return fit_language_filters(make_dataframe(spark, DOCUMENTS, rows))


def collect_detected_languages(docs, filters) -> list[tuple]:
    return [
        tuple(prediction)
        for (prediction,) in docs.select(filters.identify("text")).collect()
    ]


def test_identifies_held_out_texts_despite_label_noise(spark, filters):
    rng = random.Random(16)
    expected = list(SYLLABLES) * 100
    predictions = collect_detected_languages(
        make_documents(
            spark, [generate_text(rng, 4, lang).title() for lang in expected]
        ),
        filters,
    )
    assert [lang for lang, _ in predictions] == expected
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_filters_match_exact_set_membership_including_rare_ngrams(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {text} "
        return [
            padded[start : start + size]
            for size in (2, 3, 5)
            for start in range(len(padded) + 1 - size)
        ]

    rng = random.Random(20)
    texts = {
        lang: f"{generate_text(rng, 300, lang)} {generate_text(rng, 5)}"
        for lang in SYLLABLES
    }
    texts["en"] += f" {generate_text(rng, 200_000)} qvjxz"
    counts = {lang: Counter(extract_ngrams(text)) for lang, text in texts.items()}
    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}
    fitted = fit_language_filters(
        make_dataframe(
            spark, DOCUMENTS, [{"lang": lang, "text": texts[lang]} for lang in texts]
        )
    )

    def is_typical(ngram: str, lang: str) -> bool:
        return (
            0
            < counts[lang][ngram] / totals[lang]
            >= 0.25
            * max(counts[candidate][ngram] / totals[candidate] for candidate in counts)
        )

    for test_text in [
        "qvjxz",
        *(
            f"{generate_text(rng, 200, lang)} {generate_text(rng, 50)}"
            for lang in SYLLABLES
        ),
    ]:
        expected = [
            np.mean([is_typical(ngram, lang) for ngram in extract_ngrams(test_text)])
            for lang in fitted.languages
        ]
        assert fitted.shares(pa.array([test_text]))[0] == pytest.approx(
            expected, abs=0.02
        )


def test_identification_uses_full_text(spark, filters):
    rng = random.Random(17)
    text = f"{generate_text(rng, 20_000, 'en')} {generate_text(rng, 60_000, 'el')}"
    assert collect_detected_languages(make_documents(spark, [text]), filters) == [
        ("el", pytest.approx(0.75, abs=0.05))
    ]


def test_corrects_for_false_positives_in_saturated_filter(filters):
    noise = np.random.default_rng(18).random(filters.planes.shape) < 0.8
    saturated = replace(
        filters,
        planes=filters.planes | noise,
        false_positive_rates=np.array([0.8**3, 0, 0]),
    )
    unknown_script = "".join(
        random.Random(19).choices(
            [chr(code_point) for code_point in range(0x4E00, 0x4F00)], k=20_000
        )
    )
    assert saturated.shares(pa.array([unknown_script]))[0] == pytest.approx(
        [0, 0, 0], abs=0.03
    )


def test_handles_more_than_eight_languages_and_ties(spark):
    rows = [{"text": letter * 5, "lang": letter} for letter in "abcdefghijk"] + [
        {"text": "kk", "lang": "k"}
    ]
    predictions = collect_detected_languages(
        make_documents(spark, ["aa", "jjj", "zzz"]),
        fit_language_filters(make_dataframe(spark, DOCUMENTS, rows)),
    )
    assert [lang for lang, _ in predictions] == ["a", "j", "k"] and predictions[2][
        1
    ] == 0


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "lang", expr("if(doc_id < 3, 'xx', if(doc_id < 6, 'en', NULL))")
    )
    filters = fit_language_filters(docs)
    assert [lang for lang, _ in collect_detected_languages(docs, filters)] == [
        "und"
    ] * 3 + ["en"] * 7
    assert collect_detected_languages(
        make_documents(spark, ["12 ½ _ 📈"]), filters
    ) == [("und", 0)]


def test_handles_empty_input(spark, filters):
    assert collect_detected_languages(make_documents(spark, []), filters) == []
    assert collect_detected_languages(
        make_documents(spark, ["word"]), fit_language_filters(make_documents(spark, []))
    ) == [("und", 0)]
