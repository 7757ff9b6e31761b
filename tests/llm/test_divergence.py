"""Tests for the quality rules against brute-force counts, known divergences and labels."""

from collections import Counter
from math import log2
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermart.llm.divergence import jensen_shannon, classify_by_divergence
from ordermart.llm.queries import quality_rules
from tests.helpers import make_df, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    split_words,
)


def counted_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    repetition_counts = len(lines) - len(set(lines)), len(repeated_positions)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        *repetition_counts,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = Random(2)
    random_texts = [
        "".join(rng.choices("ab|é  \n\t", k=length)) for length in range(0, 600, 20)
    ]
    half_repeated_text = " ".join([*map(str, range(30)), *"x" * 30])
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        half_repeated_text,
        generate_text(100_000),
        "a " * 100_000,
    ]
    rows = collect_sorted_by_id(classify_by_divergence(documents(spark, texts)))
    assert [row[1:7] for row in rows] == list(map(counted_by_hand, texts))
    assert not any(row.kept for row in rows if row.base_failed)


def test_jensen_shannon_matches_known_values(spark):
    histogram_pairs = [([1, 3], [2, 6]), ([1, 0], [0, 7]), ([1, 1], [5, 0])]
    df = make_df(spark, histogram_pairs, "p array<int>, q array<int>")
    actual = [
        row[0] for row in df.select(jensen_shannon(F.col("p"), F.col("q"))).collect()
    ]
    assert actual == pytest.approx([0, 1, 1.5 - 0.75 * log2(3)])


def test_rejects_divergent_texts_and_keeps_unknown_languages(spark):
    clean_texts = [
        generate_text(60 + 20 * n, n, lang) for lang in ("aa", "cc") for n in range(15)
    ]
    menu_text = " | ".join(
        word for word in split_words(generate_text(400)) if len(word) > 5
    )
    foreign_text = generate_text(600, lang="bb")
    low_quality_texts = [generate_text(300).upper()] * 40 + [
        menu_text,
        generate_text(300).replace(" ", "$$$ "),
        foreign_text,
    ]
    texts = [*clean_texts, foreign_text, foreign_text, *low_quality_texts]
    langs = ["aa"] * 15 + ["cc"] * 15 + ["bb", None] + ["aa"] * len(low_quality_texts)
    rows = collect_sorted_by_id(classify_by_divergence(documents(spark, texts, langs)))
    assert [row.kept for row in rows] == [True] * 32 + [False] * len(low_quality_texts)
    assert [row.word_distance for row in rows[30:32]] == [None, None]


@pytest.mark.parametrize(("usual", "odd"), [("aa", None), ("aa", "rare"), (None, None)])
def test_rejects_low_quality_texts_without_language_reference(spark, usual, odd):
    clean_texts = [generate_text(60 + 20 * n, n) for n in range(15)] + [
        generate_text(600, lang="bb")
    ]
    # Synthetic low-quality texts: all caps, a navigation menu and symbol spam.
    menu_text = " | ".join(
        word for word in split_words(generate_text(400)) if len(word) > 5
    )
    low_quality_texts = [
        generate_text(300).upper(),
        menu_text,
        generate_text(300).replace(" ", "$$$ "),
    ]
    rows = collect_sorted_by_id(
        classify_by_divergence(
            documents(spark, clean_texts + low_quality_texts, [usual] * 15 + [odd] * 4)
        )
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * len(clean_texts) + [False] * len(
        low_quality_texts
    )
    assert None not in [row.character_distance for row in rows]


def test_classifies_each_duplicate_row(spark):
    assert (
        classify_by_divergence(documents(spark, ["a"] * 3, ids=[1, 1, None])).count()
        == 3
    )


def test_predictions_agree_with_labels(spark, samples):
    rows_by_id = {
        row.doc_id: row for row in quality_rules(spark, samples("sf0.01")).collect()
    }
    labels = read_rows(samples("sf0.01"), "labels")
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]]) for label in labels
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_rows if not row.base_failed
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
