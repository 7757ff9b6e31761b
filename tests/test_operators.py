"""Test the table-agnostic operators against hand-computed and brute-force results."""

from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermart.operators.components import connected_components
from ordermart.operators.constraints import (
    constraint_report,
    foreign_key,
    not_null,
    unique,
)
from ordermart.operators.cooccurrence import (
    generate_candidate_pairs,
    find_repeated_pairs,
    with_group_sizes,
)
from ordermart.operators.frames import compare_rows
from ordermart.operators.grid_vote import predict_labels
from ordermart.operators.histogram import compute_histogram
from ordermart.operators.joins import (
    BLOOM_KEY_LIMIT,
    anti_join,
    blocked_join,
    lookup,
    prefilter,
    salted_lookup,
    semi_join,
)
from ordermart.operators.keys import resolve_keys
from ordermart.operators.measures import count_duplicates
from ordermart.operators.pair_counts import count_misordered_pairs
from ordermart.operators.running import add_running_totals
from ordermart.operators.trimming import trim_outliers
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    settings,
    reference_trim_outliers,
)


def test_resolve_keys_rejects_null_keys_and_conflicting_rows(spark):
    rows = (
        [("same", None, "x")] * 2
        + [("null", 1, None), ("null", 1, "")]
        + [(None, 1, "x")]
    )
    rows += [("case", 1, "x"), ("case", 1, "X"), ("case", 1, "x"), ("", None, None)]
    resolved_df = resolve_keys(
        make_df(spark, rows, "key string, number int, text string"), ["key"]
    )
    assert_same_rows(
        resolved_df.select("key", "accepted", "reason"),
        [
            ("same", True, None),
            ("", True, None),
            ("null", False, "conflicting_rows"),
            ("case", False, "conflicting_rows"),
            (None, False, "null_key"),
        ],
    )


def test_nulls_count_as_duplicates_in_single_key_but_as_values_in_composite_key(spark):
    keys = [("a", 1), ("a", None), ("a", None), (None, 1), (None, None)]
    df = make_df(spark, keys, "a string, b int")
    assert_same_rows(count_duplicates(df, "t", ["a"]), [("t.a", 4)])
    assert_same_rows(count_duplicates(df, "t", ["a", "b"]), [("t(a,b)", 1)])


def test_lookup_is_null_safe_only_when_enabled(spark):
    df = make_df(spark, [(None,), ("a",)], "key string")
    lookup_df = make_df(spark, [(None, 1), ("a", 2)], "key string, value int")
    assert_same_rows(lookup(df, lookup_df, "key", "left"), [(None, None), ("a", 2)])
    assert_same_rows(
        lookup(df, lookup_df, "key", nulls_match=True), [(None, 1), ("a", 2)]
    )


def test_lookup_handles_hash_collisions(spark):
    df = make_df(spark, [("x", None), (None, "x")], "a string, b string")
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 1
    lookup_df = make_df(spark, [("x", None, 1)], "a string, b string, value int")
    joined_df = lookup(df, lookup_df, ["a", "b"], "left", nulls_match=True)
    assert_same_rows(joined_df, [("x", None, 1), (None, "x", None)])


def test_salted_lookup_distributes_skewed_key_without_aqe(spark, monkeypatch):
    monkeypatch.setattr("ordermart.operators.joins.POSITIONS_PER_SALT", 10)
    rows = [("hot", n) for n in range(-25, 900)] + [
        ("far", -(2**31)),
        ("far", 2**31 - 1),
    ]
    rows += [("small", 1), ("small", None), ("unknown", 50), (None, 50)]
    values_by_key = {"hot": 1, "far": 2, "small": 3, "unused": 4}
    df = make_df(spark, rows, "key string, n int")
    lookup_df = make_df(spark, list(values_by_key.items()), "key string, value int")
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        joined_df = salted_lookup(df, lookup_df, ["key"], "n", source=df)
        assert_same_rows(
            joined_df, [(key, n, values_by_key.get(key)) for key, n in rows]
        )
        rows_per_partition = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert max(rows_per_partition.values()) < len(rows) / 2


def test_prefilter_broadcasts_only_within_key_limit(spark):
    df, keys_df = spark.range(100), spark.range(3)
    assert_same_rows(prefilter(df, keys_df, 3), [(0,), (1,), (2,)])
    assert prefilter(df, keys_df, BLOOM_KEY_LIMIT + 1) is df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("ordermart.operators.joins.BROADCAST_KEY_LIMIT", 10)
    retained_ids = {
        row.id
        for row in prefilter(spark.range(20_000), spark.range(1000), 1000).collect()
    }
    assert retained_ids >= set(range(1000))
    assert len(retained_ids) < 1400


@pytest.mark.parametrize("limit", [10, 1000])
def test_semi_join_is_exact_above_and_below_broadcast_limit(spark, monkeypatch, limit):
    monkeypatch.setattr("ordermart.operators.joins.BROADCAST_KEY_LIMIT", limit)
    keys_df = spark.range(0, 9000, 30).select(F.col("id").cast("int"))
    assert_same_rows(semi_join(spark.range(9000), keys_df), keys_df)


@pytest.mark.parametrize("limit", [2, 1000])
def test_semi_and_anti_joins_are_complementary(spark, monkeypatch, limit):
    monkeypatch.setattr("ordermart.operators.joins.BROADCAST_KEY_LIMIT", limit)
    matched_rows = [("in", n) for n in (-(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1)]
    unmatched_rows = [
        ("out", n) for n in (None, 1 - 2**63, -64, -2, 1, 31, 127, 2**63 - 2)
    ]
    df = make_df(spark, matched_rows + unmatched_rows, "`odd.name` string, id long")
    keys_df = make_df(spark, [(None,), *((n,) for _, n in matched_rows)], "id long")
    assert Counter(map(tuple, semi_join(df, keys_df).collect())) == Counter(
        matched_rows
    )
    assert Counter(map(tuple, anti_join(df, keys_df).collect())) == Counter(
        unmatched_rows
    )


@pytest.mark.parametrize("join", [semi_join, anti_join])
def test_dense_keys_above_broadcast_limit_avoid_row_shuffle(
    spark, monkeypatch, capsys, join
):
    monkeypatch.setattr("ordermart.operators.joins.BROADCAST_KEY_LIMIT", 100)
    df = spark.range(6400).withColumns({"_word": F.lit("own"), "_bits": F.lit("own")})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = join(df, spark.range(0, 6400, 2))
        assert "hashpartitioning(id" not in get_physical_plan(result_df, capsys)
        assert (result_df.count(), result_df.columns) == (3200, df.columns)


def test_blocked_join_emits_each_pair_once(spark):
    rows = [(key, n) for key, size in [("a", 11), ("b", 1)] for n in range(size)]
    left_df, right_df = (
        make_df(spark, rows, f"key string, {name} int") for name in "xy"
    )
    joined_df = blocked_join(left_df, right_df, ["key"], block_rows=3).select(
        "key", "x", "y"
    )
    assert_same_rows(
        joined_df, [(*a, b[1]) for a in rows for b in rows if a[0] == b[0]]
    )


def test_constraint_report_counts_violating_rows_and_includes_passing_constraints(
    spark,
):
    lines = [("a", 11)] * 3 + [("a", None)] * 2 + [("a1", 1), (None, 1), ("", 1)]
    tables = {
        "line": make_df(spark, lines, "id string, n int"),
        "head": make_df(spark, [("a",), ("a",), ("unused",)], "id string"),
    }
    constraints = [
        not_null("line", "n"),
        not_null("head", "id"),
        unique("line", ["id", "n"]),
        foreign_key("line", "id", "head", "id"),
    ]
    assert_same_rows(
        constraint_report(tables, constraints),
        [
            ("not_null", "line.n", 2),
            ("not_null", "head.id", 0),
            ("unique", "line(id,n)", 2),
            ("foreign_key", "line.id", 2),
        ],
    )


def test_compare_rows_detects_changed_and_duplicated_rows(spark):
    left_df = make_df(spark, [(1,), (2,), (None,)], "n int")
    right_df = make_df(spark, [(1,), (1,), (3,), (None,)], "n int")
    assert_same_rows(compare_rows(left_df, right_df), [(3, 4, 3)])


def test_running_totals_accumulate_across_partitions(spark):
    values = Random(1).sample(range(-500, 500), 300)
    df = make_df(spark, [(value,) for value in values], "value long")
    totals_df = add_running_totals(
        df, [F.desc("value")], {"sum": F.col("value")}, slices=7
    )
    descending = sorted(values, reverse=True)
    expected = zip(descending, accumulate(descending), strict=True)
    assert_same_rows(totals_df, [(*row, sum(values)) for row in expected])


@pytest.mark.parametrize(
    "values", [[5, 5, None], list(range(-30, 61)), [-3, 0, 7, 7, 1000]]
)
def test_histogram_bins_boundary_values_exactly(spark, values):
    non_null = [value for value in values if value is not None]
    margin = Fraction(min(non_null) == max(non_null), 2)
    low = min(non_null) - margin
    high = max(non_null) + margin
    bin_edges = [low + n * (high - low) / 30 for n in range(31)]
    expected = [
        (
            n,
            float(start),
            float(end),
            sum(start <= v < end or v == end == high for v in non_null),
        )
        for n, (start, end) in enumerate(pairwise(bin_edges))
    ]
    assert_same_rows(
        compute_histogram(make_df(spark, [(v,) for v in values], "v int"), "v", 30),
        expected,
    )


def test_misordered_pair_counts_match_brute_force_join(spark):
    rng = Random(2)
    timestamps = [
        None,
        *(datetime(2024, 1, 1) + timedelta(hours=7 * n) for n in range(12)),
    ]
    keys = ["hot"] * 9 + [None, *"abcdef"]
    rows = [(rng.choice(keys), rng.choice(timestamps)) for _ in range(120)]
    starts = [*rows[:60], ("sound", timestamps[1])]
    ends = [*rows[60:], ("sound", timestamps[1])]
    pairs = [(a, start, end) for a, start in starts for b, end in ends if a and a == b]
    misordered = Counter(
        key for key, start, end in pairs if not (start and end and end >= start)
    )

    input_dfs = (
        make_df(spark, rows, "key string, at timestamp_ntz") for rows in (starts, ends)
    )
    counts_df = count_misordered_pairs(*input_dfs, "key")
    assert_same_rows(
        counts_df.groupBy("key").sum("misordered"), [*misordered.items(), (None, 0)]
    )
    assert_same_rows(counts_df.groupBy().sum("pairs"), [(len(pairs),)])


@pytest.mark.parametrize("task_edges", [0, 100, 1000])
def test_connected_components_handles_long_chains_cycles_and_hubs(spark, task_edges):
    nodes = Random(3).sample(range(1000), 400)
    chain, (hub, *spokes), cycle = nodes[:250], nodes[250:395], nodes[395:]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [(chain[0], None), (None, hub), (-1, -1), edges[0]]
    components_df = connected_components(
        make_df(spark, edges, "a int, b int"), task_edges
    )
    groups = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(members) for _, members in groups) == sorted(
        sorted(group) for group in (chain, [hub, *spokes], cycle)
    )
    assert all(component_id in members for component_id, members in groups)


@pytest.mark.parametrize("seed", range(3))
def test_find_repeated_pairs_matches_brute_force(spark, seed):
    rng = Random(seed)
    sizes = [1, 2, 2, 2, 3, 3, 5, 8, 8] * 2 + [20, 30, 30][: seed + 1]
    groups = [sorted(rng.sample(range(40), size)) for size in sizes]
    pair_counts = Counter(
        pair for members in groups for pair in combinations(members, 2)
    )
    rows = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    pairs_df = find_repeated_pairs(make_df(spark, rows, "basket int, product int"))
    assert_same_rows(
        pairs_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    )


def test_oversized_group_is_excluded_from_candidate_pairs(spark):
    large_group_df = spark.range(50_000).selectExpr("0L AS group", "id AS member")
    memberships_df = large_group_df.union(
        make_df(spark, [(1, 7), (1, 9)], "group long, member long")
    )
    assert generate_candidate_pairs(with_group_sizes(memberships_df)).count() == 1
    assert_same_rows(find_repeated_pairs(memberships_df), [(7, 9, 2)])


@pytest.mark.parametrize("cell_digits", [5, 1], ids=["own cells", "cuts inside cells"])
def test_trim_outliers_matches_brute_force(spark, cell_digits):
    rng = Random(4)
    groups = {
        "long tail": [1 + int(rng.lognormvariate(6, 0.8)) for _ in range(300)],
        "exactly three deviations": [100] * 9 + [200],
        "just beyond": [100] * 10 + [200],
        "largest amounts": [10**12 - 1] * 30 + [10**12 - 2],
        None: [5] * 20 + [9, 900],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    trimmed_df = trim_outliers(
        make_df(spark, rows, "name string, value long"), 3, cell_digits
    )
    assert_same_rows(
        trimmed_df,
        [(name, *reference_trim_outliers(values)) for name, values in groups.items()],
    )


def get_predictions(spark, rows):
    df = make_df(spark, rows, "id int, label string, x double")
    return {
        row.id: row.predicted
        for row in predict_labels(df, "id", "label", ["x"]).collect()
    }


def test_predict_labels_uses_nearby_rows(spark):
    rows = [(n, "low", n / 100) for n in range(4)] + [
        (n, "high", 9 + n / 100) for n in range(4, 9)
    ]
    predictions = get_predictions(
        spark, [*rows, (20, None, 0.02), (21, "high", 0.01), (22, None, None)]
    )
    assert [predictions[n] for n in (0, 4, 20, 21, 22)] == [
        "low",
        "high",
        "low",
        "low",
        "high",
    ]


def test_predict_labels_has_no_target_leakage(spark):
    assert get_predictions(spark, [(1, "a", 0.0), (2, "b", 50.0)]) == {1: "b", 2: "a"}
    assert get_predictions(spark, [(1, "a", 0.0), (2, None, 50.0)]) == {1: None, 2: "a"}

    rng = Random(5)
    other_rows = [(n, rng.choice("abcd"), rng.random() * 2) for n in range(1, 13)]
    assert (
        len(
            {
                get_predictions(spark, [(0, label, 1.0), *other_rows])[0]
                for label in [None, *"abcd"]
            }
        )
        == 1
    )
