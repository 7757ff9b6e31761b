"""Count out-of-order row pairs in a many-to-many join without materializing the pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import day_of
from ordermart.operators.frames import union_all
from ordermart.operators.joins import lookup
from ordermart.operators.running import add_sliced_running_totals
from ordermart.schemas.types import WIDE_INTEGER
from ordermart.sources.scratch import materialize


def count_misordered_pairs(
    starts_df: DataFrame, ends_df: DataFrame, join_key: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return partial `pairs` and `misordered` counts by `scope` and `join_key`, to be summed.

    Each row of `starts_df` pairs with each row of `ends_df` that has the same scope and join key.
    A pair is misordered if the end's timestamp `at` is before the start's, or if either is null.
    Ends with no misordered pairs are aggregated under a null key, so `pairs` can be summed per
    scope only, while `misordered` can also be summed per key.

    Most ends are resolved by comparing them with the earliest and latest start for their key. The
    few in between are ranked among that key's starts, so the cost stays linear even if a key is
    skewed on both sides.
    """
    group_cols = [*scope, join_key]
    totals_df = materialize(
        _compare_with_start_bounds(starts_df, ends_df, join_key, scope)
    )
    resolved_df = totals_df.select(*group_cols, "pairs", "misordered")
    unresolved_df = totals_df.filter(F.isnotnull("at")).select(
        *group_cols, "at", "ends"
    )
    if unresolved_df.isEmpty():
        return resolved_df
    matched_starts_df = lookup(
        starts_df, unresolved_df.select(group_cols).distinct(), group_cols, "semi"
    )
    return union_all(
        [resolved_df, _count_later_starts(matched_starts_df, unresolved_df, group_cols)]
    )


def _compare_with_start_bounds(
    starts_df: DataFrame, ends_df: DataFrame, join_key: str, scope: Sequence[str]
) -> DataFrame:
    """Aggregate pair counts by comparing each end with its key's earliest and latest start.

    An end between the two keeps its `at` for later ranking, and only its pairs with
    null-timestamp starts count as misordered here.
    """
    bounds_df = starts_df.groupBy(*scope, join_key).agg(
        F.count("*").alias("pairs"),
        F.count_if(F.isnull("at")).alias("undated"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    end_at = F.col("at")
    first_start = F.col("first")
    last_start = F.col("last")
    is_between = (first_start <= end_at) & (end_at < last_start)
    misordered_count = F.when(first_start <= end_at, F.col("undated")).otherwise(
        F.col("pairs")
    )
    failing_key = F.when(is_between | (misordered_count > 0), F.col(join_key))
    return (
        lookup(ends_df, bounds_df, [*scope, join_key])
        .groupBy(
            *scope, failing_key.alias(join_key), F.when(is_between, end_at).alias("at")
        )
        .agg(
            F.count("*").alias("ends"),
            F.sum(F.col("pairs").cast(WIDE_INTEGER)).alias("pairs"),
            F.sum(misordered_count.cast(WIDE_INTEGER)).alias("misordered"),
        )
    )


def _count_later_starts(
    starts_df: DataFrame, end_counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count as `misordered` the pairs whose start has a non-null timestamp later than the end's."""
    dated_starts_df = starts_df.filter(F.isnotnull("at")).withColumn("starts", F.lit(1))
    event_counts_df = (
        union_all([dated_starts_df, end_counts_df])
        .groupBy(*group_cols, "at")
        .agg(
            day_of("at").alias("day"),
            F.count("starts").alias("starts"),
            F.sum("ends").alias("ends"),
        )
    )
    cumulative_df = add_sliced_running_totals(
        event_counts_df, "day", ["at"], {"started": F.col("starts")}, group_cols
    )
    misordered_count = F.col("ends").cast(WIDE_INTEGER) * (
        F.col("started_total") - F.col("started")
    )
    return cumulative_df.filter(F.isnotnull("ends")).select(
        *group_cols, misordered_count.alias("misordered")
    )
