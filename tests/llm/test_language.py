"""Tests for language identification: mixture proportions, edge cases and held-out accuracy."""

import zlib

import numpy as np
import pytest

from ordermart.llm.language import (
    identify_languages,
    infer_mixtures,
    train_language_model,
)
from ordermart.llm.queries import language_mixtures
from tests.helpers import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(3000, 1, lang) for lang in SYLLABLES]
    return train_language_model(
        documents(spark, [*texts, "unlabelled", None], [*SYLLABLES, None, "dd"])
    )


def test_identifies_languages_and_shares_in_mixed_text(spark, model):
    mixtures = [{"bb": 8}, {"aa": 300, "cc": 100}, {"aa": 100, "bb": 300, "cc": 200}]
    mixtures.append({"aa": 900, "cc": 90_000})
    doc_segments = [
        {lang: generate_text(num_words, 7, lang) for lang, num_words in mixture.items()}
        for mixture in mixtures
    ]
    texts = [" ".join(segments.values()) for segments in doc_segments]
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), model))
    for row, segments, text in zip(rows, doc_segments, texts, strict=True):
        expected = {
            lang: len(segment) / len(text) for lang, segment in segments.items()
        }
        assert row.shares == pytest.approx(expected, abs=0.02)
        assert row.lang == max(expected, key=expected.get)
        assert row.score == pytest.approx(expected[row.lang], abs=0.02)


def test_language_is_added_only_if_gain_exceeds_penalty():
    log_likelihoods = np.array([[0.0] * 19 + [-10], [-10] * 19 + [0]])
    for penalty, expected in ((8, [1, 0]), (1, [0.95, 0.05])):
        shares, _ = infer_mixtures(log_likelihoods, np.array([0, 20]), penalty)
        assert shares[:, 0] == pytest.approx(expected, abs=0.001)


def test_tie_resolves_to_first_language():
    shares, scores = infer_mixtures(np.zeros((2, 3)), np.array([0, 3]), 8)
    assert (shares.tolist(), scores.tolist()) == ([[1], [0]], [0.5])


def test_handles_edge_case_texts_and_duplicate_ids(spark, model):
    ids = [None, 1, 1, *range(3, 10)]
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, EDGE_CASE_TEXTS, ids=ids), model)
    )
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.lang in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_empty_model_predicts_undetermined(spark):
    df = documents(spark, ["some words"], [None])
    assert collect_sorted_by_id(identify_languages(df, train_language_model(df))) == [
        (0, "und", 0, {})
    ]


def test_accuracy_on_held_out_documents(spark, samples):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(samples("sf0.01"), "documents")
    }
    rows = language_mixtures(spark, samples("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
