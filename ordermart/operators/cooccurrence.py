"""Find member pairs that co-occur in at least two groups, without a full self-join.

A pair that shares two groups must share one that is not the largest group of either member. Each
member is therefore removed from its largest group before pairs are generated. This is the prefix
filter used in set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). The largest group yields
no candidates regardless of its size, and the second largest yields only true matches. In general,
a large group with k larger groups yields at most about k candidates per true match. The filter can
miss one shared group per pair, so that group is looked up afterwards to make the counts exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import blocked_join, lookup
from ordermart.sources.scratch import materialize


def find_repeated_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs (`member_a` < `member_b`) with a `shared_groups` count of at least two.

    `memberships` must contain distinct (group, member) rows. It is scanned twice, so it should be
    cheap to read. Nulls are never paired.
    """
    with_sizes = materialize(with_group_sizes(memberships.toDF("group", "member")))
    candidates = generate_candidate_pairs(with_sizes)
    membership_flags = with_sizes.withColumn("hidden", F.lit(1))
    pair_counts = lookup(
        candidates, membership_flags, ["group", "member"], "left"
    ).select(
        "member_a",
        "member_b",
        (F.col("seen") + F.zeroifnull("hidden")).alias("shared_groups"),
    )
    return pair_counts.filter(F.col("shared_groups") >= 2)


def with_group_sizes(memberships: DataFrame) -> DataFrame:
    """Add the group `size` to each membership and drop single-member groups."""
    sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    return lookup(memberships, sizes.filter(F.col("size") > 1), "group")


def generate_candidate_pairs(memberships: DataFrame) -> DataFrame:
    """Return candidate pairs with their shared group count after prefix filtering (`seen`).

    A pair shares one more group if and only if its (`group`, `member`) exists in `memberships`.
    """
    filtered = materialize(_exclude_largest_group(memberships))
    left, right = (
        filtered.toDF("group", f"member_{side}", f"largest_{side}") for side in "ab"
    )
    pairs = blocked_join(left, right, ["group"]).filter("member_a < member_b")

    # No member is in a group ranked above its largest, so only the lower of the two can be shared.
    group = F.least("largest_a", "largest_b")["group"]
    member = F.when(F.col("largest_a") < F.col("largest_b"), F.col("member_b"))
    return pairs.groupBy(
        "member_a",
        "member_b",
        group.alias("group"),
        F.coalesce(member, "member_a").alias("member"),
    ).agg(F.count("*").alias("seen"))


def _exclude_largest_group(memberships: DataFrame) -> DataFrame:
    largest = memberships.groupBy("member").agg(
        F.max(F.struct("size", "group")).alias("largest")
    )
    filtered = lookup(memberships, largest, "member").filter(
        F.col("group") != F.col("largest.group")
    )
    return filtered.select("group", "member", "largest")
