"""Tests for the Jaccard similarity join and its helpers against brute-force comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm.divide_skip import InvertedIndex, find_spanning_edges
from ordermart.llm.jaccard_join import (
    JaccardJoinConfig,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
    remove_near_duplicates,
)
from ordermart.llm.queries import near_duplicates
from ordermart.llm.shingles import count_shingles, build_shingle_sets
from ordermart.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    split_words,
)


def shingles_of(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_groups(texts):
    shingle_sets, group_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [(n, len(shingle_sets[n]), group_ids[n]) for n in range(len(texts))]


def numbers(start, stop):
    return " ".join(map(str, range(start, stop)))


def generate_variants(text, count, max_edits, rng):
    for _ in range(count):
        words = split_words(text)
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        yield " ".join(words)


def test_shingle_hashes_match_iff_words_match():
    texts = [*EDGE_CASE_TEXTS[1:], "ONE", "two\nwords", "É", "é"]
    texts += ["a b c d e", "a b c d", "e d c b a", "a " * 9]
    hash_sets = [
        set(hashes.tolist()) for hashes in build_shingle_sets(pa.array(texts), 5)
    ]
    for a, b in combinations(range(len(texts)), 2):
        assert len(hash_sets[a] & hash_sets[b]) == len(
            shingles_of(texts[a]) & shingles_of(texts[b])
        )
    assert list(map(len, hash_sets)) == [len(shingles_of(text)) for text in texts]


def test_unique_shingles_are_counted_across_tasks_and_buckets(spark):
    texts = [
        f"{generate_text(40, n % 25)} {generate_text(n, 100 + n)}" for n in range(70)
    ] + [""]
    doc_frequencies = Counter(
        shingle for text in texts for shingle in shingles_of(text)
    )
    df = documents(spark, texts).select("doc_id", "text").repartition(3)
    shingle_sets = enumerate(map(shingles_of, texts))
    expected = [
        (n, len(shingles), sum(doc_frequencies[shingle] == 1 for shingle in shingles))
        for n, shingles in shingle_sets
    ]
    assert_same_rows(count_shingles(df, 5, bucket_bytes=100), expected)


@pytest.mark.parametrize("seed", range(20))
def test_index_search_returns_exactly_the_sets_meeting_min_overlap(seed):
    rng = Random(seed)
    shingle_sets = [set(rng.sample(range(30), rng.randint(1, 28))) for _ in range(40)]
    index = InvertedIndex([np.array(sorted(shingles)) for shingles in shingle_sets])
    for query_id, shingles in enumerate(shingle_sets):
        min_overlaps = np.array([1 + seed + rng.randrange(3) for _ in shingle_sets])
        candidate_mask = np.array(
            [n != query_id and rng.random() < 0.8 for n in range(len(shingle_sets))]
        )
        expected = [
            n
            for n in np.flatnonzero(candidate_mask)
            if len(shingles & shingle_sets[n]) >= min_overlaps[n]
        ]
        assert list(index.search(query_id, min_overlaps, candidate_mask)) == expected


def test_near_duplicates_produce_only_spanning_edges():
    shingle_sets = [np.array([*range(100), 100 + n]) for n in range(300)]
    assert len(find_spanning_edges(shingle_sets, np.arange(300), 300, 0, 80)) == 299


@pytest.mark.parametrize("block_sets", [256, 6])
def test_groups_match_brute_force(spark, block_sets):
    rng = Random(block_sets)
    boilerplate = generate_text(70, 1)
    long_text = generate_text(60_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        f"{long_text} {generate_text(500, 3)}",
        *[generate_text(30, 4)] * 40,
    ]
    # Pairs with similarity exactly 0.8 and just below, and a chain with disjoint endpoints.
    texts += [numbers(0, 104), numbers(0, 84), numbers(200, 304), numbers(200, 283)]
    texts += [numbers(1000 + 10 * n, 1104 + 10 * n) for n in range(15)]
    texts += [
        *generate_variants(generate_text(60, 5), 60, 3, rng),
        *generate_variants(generate_text(150, 6), 40, 5, rng),
    ]
    texts += [
        f"{boilerplate} {generate_text(rng.randrange(25), 100 + n)}" for n in range(40)
    ]
    rng.shuffle(texts)
    actual_df = find_near_duplicate_groups(
        documents(spark, texts), JaccardJoinConfig(block_sets=block_sets)
    )
    assert_same_rows(actual_df, reference_groups(texts))


def test_pairs_of_distinct_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        *[generate_text(30, 4)] * 5,
        *generate_variants(generate_text(150, 6), 40, 4, Random(8)),
    ]
    texts += [numbers(0, 104), numbers(0, 84), numbers(200, 304), numbers(200, 283)]
    texts += [numbers(1000 + n, 1104 + n) for n in range(15)]
    shingle_sets = {
        texts.index(text): shingles_of(text) for text in texts if split_words(text)
    }
    expected = [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(expected) > 2 * len(texts)
    actual_df = find_near_duplicate_pairs(
        documents(spark, texts), JaccardJoinConfig(block_sets=12)
    )
    assert_same_rows(actual_df, expected)


def test_dedup_keeps_all_rows_and_columns_of_one_document_per_group(spark):
    texts = [
        generate_text(50, 1),
        generate_text(50, 1),
        generate_text(50, 1),
        generate_text(90, 2),
        generate_text(90, 2),
        None,
        None,
        "x",
    ]
    df = documents(spark, texts, ids=[1, 1, 2, 2, 3, 4, 5, None])
    expected = [row for row in collect_sorted_by_id(df) if row.doc_id not in (2, 3)]
    assert collect_sorted_by_id(remove_near_duplicates(df)) == expected


def test_corpus_groups_match_reference_sql(spark, samples):
    corpus_dir = samples("sf0.01")
    assert_matches_sql(
        near_duplicates(spark, corpus_dir), corpus_dir, NEAR_DUPLICATE_GROUPS_SQL
    )
