"""Source mixing tests: targets against iterative redistribution, and slot scheduling."""

from collections import Counter
from decimal import Decimal
from random import Random

import pytest

from ordermart.llm import mixing
from ordermart.llm.queries import source_mix
from tests.helpers import assert_same_rows, make_df, get_physical_plan, read_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words

SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, source_size long, target double"


def reference_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in targets
        }
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if per_weight * uncapped[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | {
                name: per_weight * weight for name, weight in uncapped.items()
            }
        targets |= capped


def test_document_sizes_handle_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    docs_df = documents(spark, [*texts, "x", "one"], ids=[*range(len(texts)), 4, 3])
    expected = [(n, None, len(split_words(text))) for n, text in enumerate(texts)]
    assert_same_rows(mixing.compute_document_sizes(docs_df), expected)


def test_excess_from_capped_sources_is_fully_redistributed(spark):
    sizes = {"": 2, "B": 0, "a": 900, "Ａ": 130, "\U0001f4e6": 70, None: 70}
    weights = dict(zip(sizes, [5, 2, 1] * 2, strict=True))
    sizes_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(sizes.items())], SIZES_SCHEMA
    )
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (5, 2, 1))
    )
    expected = reference_targets(sizes, weights)
    assert_same_rows(
        targets_df, [(name, sizes[name], float(expected[name])) for name in sizes]
    )


def test_slots_follow_golden_ratio_schedule_with_equal_block_sizes(spark, capsys):
    rng = Random(1)
    sources = [None, "a", "a", "b"] * 20
    rows = [
        (n, source, rng.choice([0, 3, 40, 40, 200])) for n, source in enumerate(sources)
    ]
    totals = {
        name: sum(size for _, source, size in rows if source == name)
        for name in (None, "a", "b")
    }
    targets = {None: 2400, "a": 600, "b": 1000}
    targets_df = make_df(
        spark,
        [(name, totals[name], float(targets[name])) for name in targets],
        TARGETS_SCHEMA,
    )
    mix_df = mixing.mix_sources(
        make_df(spark, rows, SIZES_SCHEMA), targets_df, block_words=10
    )
    assert "Python" not in get_physical_plan(mix_df, capsys)
    chunks = mix_df.collect()

    fractions = [
        Decimal("0.618033988749894848") * (slot + 1) % 1 for slot in range(400)
    ]
    offsets = [10 * sorted(fractions).index(fraction) for fraction in fractions]
    slot_sources = [
        None if offset < 2400 else "a" if offset < 3000 else "b" for offset in offsets
    ]
    assert {(chunk.slot, chunk.source) for chunk in chunks} == set(
        enumerate(slot_sources)
    )
    assert {name: 10 * slot_sources.count(name) for name in targets} == targets
    assert all(
        abs(slot_sources[:end].count("a") - 0.15 * end) < 3 for end in range(400)
    )
    positions = sorted(
        (chunk.slot, chunk.position + n) for chunk in chunks for n in range(chunk.words)
    )
    assert positions == [
        (slot, position) for slot in range(400) for position in range(10)
    ]
    sampled_words = [
        (chunk.doc_id, chunk.first_word + n, chunk.epoch)
        for chunk in chunks
        for n in range(chunk.words)
    ]
    assert len(set(sampled_words)) == len(sampled_words)
    assert all(
        0 <= word_index < rows[doc_id][2] and epoch < 3
        for doc_id, word_index, epoch in sampled_words
    )

    reordered_df = make_df(spark, rows[::-1], SIZES_SCHEMA).repartition(3)
    rerun_df = mixing.mix_sources(reordered_df, targets_df, block_words=10)
    assert_same_rows(rerun_df, chunks)


@pytest.mark.parametrize("hot_words", [50_001, 140_000_001])
def test_small_sources_meet_targets_under_skew(spark, hot_words):
    targets = {f"tiny {n}": [160, 600, 1500, 2048, 6000][n % 5] for n in range(60)}
    rows = [(n, source, 300) for n, source in enumerate([*targets] * 7)]
    rows += [(len(rows) + n, "hot", hot_words // 50) for n in range(100)]
    totals = dict.fromkeys(targets, 2100) | {"hot": hot_words // 50 * 100}
    targets["hot"] = hot_words
    targets_df = make_df(
        spark,
        [(name, totals[name], float(targets[name])) for name in targets],
        TARGETS_SCHEMA,
    )
    sizes_df = make_df(spark, rows, SIZES_SCHEMA)
    mix_df = mixing.mix_sources(sizes_df, targets_df)

    slots = sorted(mix_df.groupBy("slot", "source").sum("words").collect())
    block_sizes = {name: [] for name in targets}
    for _, source, words in slots:
        block_sizes[source].append(words)
    assert {name: sum(sizes) for name, sizes in block_sizes.items()} == targets
    assert {words for sizes in block_sizes.values() for words in sizes[:-1]} == {2048}
    assert [row.slot for row in slots] == list(range(len(slots)))
    tiny_positions = [row.slot / len(slots) for row in slots if row.source != "hot"]
    assert tiny_positions == pytest.approx(
        [n / len(tiny_positions) for n in range(len(tiny_positions))], abs=0.05
    )
    assert {
        row.source for row in mixing.get_mixed_documents(sizes_df, mix_df).collect()
    } == set(targets)


def test_whole_documents_are_repeated_in_mix_order(spark):
    docs_df = documents(spark, ["a b c d", "e f", "g h i j", None])
    # The mix samples the first document 2.5 times and the third 0.25 times.
    chunks = [
        (0, 0, 0, 0, 4, 3),
        (1, 0, 0, 1, 2, 2),
        (1, 2, 0, 2, 4, 1),
        (2, 0, 0, 0, 4, 1),
    ]
    chunks += [
        (2, 1, 1, 0, 4, 2),
        (3, 0, 1, 0, 4, 2),
        (3, 2, 2, 0, 4, 1),
        (4, 0, 2, 0, 4, 1),
    ]
    schema = "slot long, position long, epoch int, doc_id long, size long, words long"
    mixed_df = mixing.get_mixed_documents(docs_df, make_df(spark, chunks, schema))
    first, second, *_ = docs_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert mixed_df.collect() == [first, second, first, first]


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    corpus = read_rows(sample_dir, "documents")
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in corpus}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    sampled_words = Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(sizes.values())
    )
    assert all(
        words == pytest.approx(target, rel=0.01)
        for (_, target), words in sampled_words.items()
    )
