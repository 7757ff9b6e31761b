"""Toxicity tests: held-out accuracy, misspellings and edge cases. The insults are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm.corpus import sample_labelled_documents
from ordermart.llm.queries import toxicity_scores
from ordermart.llm.toxicity import (
    fit_toxicity,
    score_toxicity,
    train_toxicity,
    remove_toxic_documents,
)
from tests.helpers import make_df, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def make_toxic_text(word, seed):
    return f"{generate_text(30, seed)} {word} {generate_text(30, seed + 1000)} {word}"


@pytest.fixture(scope="module")
def model():
    toxic = [make_toxic_text(["blockhead", "numbskull"][n % 2], n) for n in range(40)]
    clean = [generate_text(60, n) for n in range(100, 220)]
    return fit_toxicity([*toxic, *clean], np.repeat([1, 0], [40, 120]))


def test_detects_unseen_misspellings(model):
    words = ["BLOCKHEADS!!", "bl0ckhead", "numbskul", "nummbskull", "weather"]
    scores = model.scores(pa.array([make_toxic_text(word, 500) for word in words]))
    assert list(scores >= 0.7) == [True, True, True, True, False]


def test_long_text_is_scored_without_truncation_and_independently_of_batch(model):
    clean = generate_text(40_000)
    toxic = generate_text(40_000) + " blockhead" * 1500
    batch_scores = model.scores(pa.array([clean, "numbskull", toxic]))
    assert batch_scores[0] < 0.3 < 0.7 < batch_scores[2]
    assert batch_scores[2] == pytest.approx(model.scores(pa.array([toxic]))[0])


def test_scoring_and_filtering_handle_edge_case_and_duplicate_rows(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, "blockhead", "blockhead"],
        ids=[None, *range(9), 99, 99],
    )
    scores = [row.score for row in collect_sorted_by_id(score_toxicity(docs_df, model))]
    assert (
        all(0 < score < 0.3 for score in scores[:-2]) and scores[-1] == scores[-2] > 0.9
    )
    assert (
        collect_sorted_by_id(remove_toxic_documents(docs_df, model))
        == collect_sorted_by_id(docs_df)[:-2]
    )


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(0, None), (99, 1)], 0.5), ([(3, 0)], 0)]
)
def test_training_without_toxic_examples(spark, rows, score):
    labels_df = make_df(spark, rows, "doc_id long, toxic int")
    trained_model = train_toxicity(documents(spark, EDGE_CASE_TEXTS), labels_df)
    assert trained_model.scores(pa.array(["anything"])) == pytest.approx(
        [score], abs=0.01
    )


def test_samples_are_balanced_size_limited_and_untruncated(spark):
    docs_df = documents(spark, ["x" * 5000] + ["y" * 10] * 499)
    labels_df = make_df(
        spark, [(n, n < 50) for n in range(500)], "doc_id long, label boolean"
    )
    sample = sample_labelled_documents(docs_df, labels_df, max_rows=60, max_bytes=500)
    assert sample["text"].to_pylist() == ["y" * 10] * 50
    assert 15 < sum(sample["label"].to_pylist()) < 35


def test_classifies_held_out_documents_accurately(spark, samples):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(samples("sf0.1"), "labels")
    }
    rows = toxicity_scores(spark, samples("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 4 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
