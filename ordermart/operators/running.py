"""Running totals over a whole table or a very large group, without a single-partition sort.

The ordered rows are split into slices, and each slice's total and running totals are computed
independently. Only the slice totals, one row per slice, pass through a window across all slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sources.scratch import materialize

_SLICE = "_slice"
_RANGE = "_range"


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    slices: int | None = None,
) -> DataFrame:
    """Add each running total, including the current row, and its grand total as `<name>_total`.

    `order_by` must have no ties. Slices are range partitions of roughly equal size, and Spark
    chooses their number by default. They are materialized first because their bounds are sampled
    and could change on recomputation.
    """
    partitioned_df = df.repartitionByRange(*([slices] if slices else []), *order_by)
    materialized_df = materialize(
        partitioned_df.withColumn(_RANGE, F.spark_partition_id())
    )
    return add_sliced_running_totals(materialized_df, _RANGE, order_by, totals).drop(
        _RANGE
    )


def add_sliced_running_totals(
    df: DataFrame,
    slice_column: str,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the same columns as `add_running_totals` to rows already in slices of bounded size.

    Rows are ordered by `slice_column`, then by `order_by` within each slice. Totals reset for
    each value of the `within` columns.
    """
    sliced_df = df.withColumn(_SLICE, F.struct(*within, slice_column))
    group_window = Window.partitionBy(*(F.col(_SLICE)[name] for name in within))
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    sum_exprs = [F.sum(expr).alias(name) for name, expr in totals.items()]
    slice_totals_df = sliced_df.groupBy(_SLICE).agg(*sum_exprs)
    offsets_df = slice_totals_df.select(
        _SLICE,
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in totals
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in totals),
    )
    local_totals_df = sliced_df.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in totals.items()}
    )
    global_totals = {
        name: F.col(name) + F.zeroifnull(f"_before_{name}") for name in totals
    }
    temp_cols = [_SLICE, *(f"_before_{name}" for name in totals)]
    return (
        local_totals_df.join(offsets_df, _SLICE)
        .withColumns(global_totals)
        .drop(*temp_cols)
    )
