"""Test the Kneser-Ney model against a recursive reference, and the filter against labels."""

from collections import Counter
from functools import cache
from math import exp, inf, log

import pytest

from ordermart.llm.kneser_ney import bits_per_character, score_perplexity, train_model
from ordermart.llm.perplexity_filter import classify_by_perplexity
from ordermart.llm.queries import perplexity_quality
from tests.helpers import make_df, get_physical_plan, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def ngrams(text, order):
    padding = [0] * (order - 1)
    symbols = [
        *padding,
        *(ord(c) % (2 ** bits_per_character(order) - 1) for c in text),
        *padding,
    ]
    return [
        tuple(symbols[start : start + order])
        for start in range(len(symbols) - order + 1)
    ]


def fit_reference_model(texts, order):
    counts = {order: Counter(ngram for text in texts for ngram in ngrams(text, order))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    @cache
    def discount(length, count):
        count_of_counts = Counter(counts[length].values())
        k = min(count, 3)
        if not (count and count_of_counts[1] and count_of_counts[k]):
            return k / 2
        base = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimate = k - (k + 1) * base * count_of_counts[k + 1] / count_of_counts[k]
        return estimate if 0 < estimate < k else k / 2

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / (2 ** bits_per_character(order) - 1)
        length = len(ngram)
        ngram_count = counts[len(ngram)][ngram]
        context_counts = [
            count for other, count in counts[length].items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount(length, count) for count in context_counts)
        return (
            ngram_count
            - discount(length, ngram_count)
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_reference_model_probabilities_sum_to_one():
    probability = fit_reference_model([generate_text(200)], 7)
    context = ngrams(generate_text(200), 7)[20][:-1]
    assert sum(
        probability((*context, symbol)) for symbol in range(511)
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4])
def test_perplexities_match_reference_model(spark, capsys, order):
    train_texts = {
        "aa": [generate_text(150, 1), generate_text(40, 2)],
        "cc": [generate_text(100, 3, "cc")],
    }
    train_df = documents(
        spark, [*train_texts["aa"], *train_texts["cc"]], ["aa", "aa", "cc"]
    )
    model = train_model(train_df, order)
    texts = [
        *EDGE_CASE_TEXTS[2:],
        *(generate_text(30 * n + 1, n, lang) for n in range(6) for lang in train_texts),
    ]
    langs = ["aa", "cc", "cc", "aa"] * (len(texts) // 4)
    docs_df = documents(spark, [*texts, None, "unknown"], [*langs, "aa", None])
    scored_df = score_perplexity(docs_df, model, shard_bytes=1000)

    reference_models = {
        lang: fit_reference_model(lang_texts, order)
        for lang, lang_texts in train_texts.items()
    }
    pairs = zip(texts, langs, strict=True)
    log_probs = [
        [log(reference_models[lang](ngram)) for ngram in ngrams(text, order)]
        for text, lang in pairs
    ]
    expected = [
        exp(-sum(doc_log_probs) / len(doc_log_probs)) for doc_log_probs in log_probs
    ]
    *known_lang_scores, unknown_lang_score = (
        row.perplexity for row in collect_sorted_by_id(scored_df)
    )
    assert (known_lang_scores, unknown_lang_score) == (
        pytest.approx([*expected, inf], rel=1e-5),
        None,
    )
    assert "ReusedExchange" in get_physical_plan(scored_df, capsys)


def test_thresholds_are_computed_per_language(spark):
    trusted_docs = [
        (generate_text(150, n, lang or "bb"), lang)
        for lang in ("aa", None)
        for n in range(30)
    ]
    cases = {
        (generate_text(400_000, 99), "aa"): True,
        (generate_text(150, 99, "bb"), None): True,
        (generate_text(150, 99, "bb"), "aa"): False,
        (generate_text(150).upper(), "aa"): False,
        ("no model judges this", "zz"): True,
        ("", "aa"): False,
        (None, "zz"): False,
    }
    texts, langs = zip(*trusted_docs, *cases, trusted_docs[0], strict=True)
    ids = [*range(len(texts) - 1), 0]
    trusted_ids_df = make_df(
        spark, [(n,) for n in (*range(60), 0, None)], "doc_id long"
    )
    rows = collect_sorted_by_id(
        classify_by_perplexity(documents(spark, texts, langs, ids=ids), trusted_ids_df)
    )
    assert [row.kept for row in rows] == [True] * 61 + list(cases.values())
    assert len({row.high for row in rows}) == 3


def test_filter_agrees_with_quality_labels(spark, samples):
    kept_by_id = {
        row.doc_id: row.kept
        for row in perplexity_quality(spark, samples("sf0.01")).collect()
    }
    labels = read_rows(samples("sf0.01"), "labels")
    confusion_matrix = Counter(
        (label["quality"], kept_by_id[label["doc_id"]]) for label in labels
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 8 * confusion_matrix[0, True]
