"""Iterative outlier trimming (sigma clipping) per group, in exact integer arithmetic.

The retained values of a group always form one interval, so rows are first aggregated into cells:
bins of adjacent values with their count, sum and sum of squares. The number of cells per group is
bounded regardless of row count, and a single task iterates as long as only whole cells are dropped.
If a cutoff falls inside a cell, Spark applies it to the underlying values and trimming resumes.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.operators.frames import union_all
from ordermart.operators.joins import lookup
from ordermart.schemas.types import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    WIDE_INTEGER,
    build_schema,
)
from ordermart.sources.scratch import Scratch, materialize

# Values are binned into one cell if they have the same length and share this many leading digits.
# Values of up to twelve digits therefore fall into at most 730,000 cells.
CELL_DIGITS = 5


def trim_outliers(
    df: DataFrame, num_stddevs: int, cell_digits: int = CELL_DIGITS
) -> DataFrame:
    """Remove outliers from each group of (group, value) rows, iterating until convergence.

    Values must be positive integers, and null is a valid group. Each iteration drops all values
    more than `num_stddevs` population standard deviations from the current mean. Returns one row
    per `group` with `row_count`, `trims` (the number of iterations that dropped values),
    `kept_count`, `low`, `high` and `mean`.
    """
    with Scratch(df.sparkSession) as scratch:
        values_df = df.toDF("group", "value")
        frequencies_df = scratch.materialize(
            values_df.groupBy("group", "value").count()
        )
        pending_df = frequencies_df.withColumns(
            {"trims": F.lit(0), "row_count": F.lit(0)}
        )
        results = []
        while True:
            trimmed_df = materialize(
                _trim_cells(_aggregate_cells(pending_df, cell_digits), num_stddevs)
            )
            results.append(trimmed_df.where("is_final").drop("is_final"))
            cutoffs_df = trimmed_df.where(~F.col("is_final"))
            if cutoffs_df.isEmpty():
                return union_all(results)
            pending_df = lookup(
                frequencies_df, cutoffs_df, "group", nulls_match=True
            ).where(F.col("value").between(F.col("low"), F.col("high")))


def _aggregate_cells(frequencies_df: DataFrame, cell_digits: int) -> DataFrame:
    value_str = F.col("value").cast("string")
    value = F.col("value").cast(WIDE_INTEGER)
    cell = F.rpad(F.left(value_str, F.lit(cell_digits)), F.length(value_str), "0")
    return frequencies_df.groupBy(
        "group", "trims", "row_count", cell.alias("cell")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("count").alias("count"),
        F.sum(value * F.col("count")).alias("total"),
        F.sum(value * value * F.col("count")).alias("squares"),
    )


def _trim_cells(cells_df: DataFrame, num_stddevs: int) -> DataFrame:
    schema = build_schema(
        group=cells_df.schema["group"].dataType,
        row_count=BIGINT,
        kept_count=BIGINT,
        trims=INT,
        low=BIGINT,
        high=BIGINT,
        mean=DOUBLE,
        is_final=BOOLEAN,
    )
    trim_group = _make_cell_trimmer(num_stddevs, to_arrow_schema(schema))
    return cells_df.groupBy("group").applyInArrow(trim_group, schema)


def _make_cell_trimmer(
    num_stddevs: int, schema: pa.Schema
) -> Callable[[pa.Table], pa.Table]:
    def trim_group(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("low")
        result = (
            cells.select(["group", "row_count", "trims"]).slice(0, 1).to_pylist()[0]
        )
        lows = cells["low"].to_pylist()
        highs = cells["high"].to_pylist()
        prefix_sums = [
            list(accumulate(map(int, cells[name].to_pylist()), initial=0))
            for name in ("count", "total", "squares")
        ]
        result["row_count"] = result["row_count"] or prefix_sums[0][-1]
        active_range = (0, len(lows))
        while True:
            count, total, sum_squares = (
                sums[active_range[1]] - sums[active_range[0]] for sums in prefix_sums
            )
            # Use Python integers because these products overflow Spark's 38-digit decimals.
            scaled_margin = isqrt(num_stddevs**2 * (count * sum_squares - total**2))
            low = -((scaled_margin - total) // count)
            high = (total + scaled_margin) // count
            contained_range = (
                bisect_left(lows, low, *active_range),
                bisect_right(highs, high, *active_range),
            )
            overlap_range = (
                bisect_left(highs, low, *active_range),
                bisect_right(lows, high, *active_range),
            )
            result["trims"] += contained_range != active_range
            if contained_range == active_range or contained_range != overlap_range:
                result.update(
                    kept_count=count,
                    low=max(low, lows[active_range[0]]),
                    high=min(high, highs[active_range[1] - 1]),
                    mean=total / count,
                    is_final=contained_range == active_range,
                )
                return pa.Table.from_pylist([result], schema)
            active_range = contained_range

    return trim_group
