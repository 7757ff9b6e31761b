"""Approximate nearest-neighbour classification without pairwise row comparisons.

Features are bucketed into several randomly offset grids, from fine to coarse. In each cell, the
labelled rows vote on the labels of the other rows. This needs only counts and equi-joins, so it
scales to any number of rows and labels, and leave-one-out prediction is a single subtraction.
"""

from collections.abc import Sequence
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup

# Cell width of each grid, relative to the feature scale.
CELL_WIDTHS = (0.6, 0.75, 0.9, 1.1, 1.3, 1.6, 2.0, 2.5)

# Each cell splits its vote among this many of its most frequent labels.
LABELS_PER_VOTE = 2

# Smoothing term added to the vote denominator to down-weight sparse cells.
ABSTENTIONS = 2


def predict_labels(
    df: DataFrame, key: str, label: str, features: Sequence[str]
) -> DataFrame:
    """Return each `key` with its `label` and its leave-one-out `predicted` label.

    Features should have roughly unit scale and may be null. The prediction is null only if no
    other row has a label. `df` is scanned several times.
    """
    cells = F.array(
        *(
            _grid_cell_id(grid, width, features)
            for grid, width in enumerate(CELL_WIDTHS)
        )
    )
    row_cells = df.select(key, label, F.explode(cells).alias("cell"))
    cell_stats = lookup(
        row_cells, _summarize_cells(row_cells, label), "cell", "left"
    ).drop("cell")
    # Add the global label distribution so every row gets a vote. Using literals avoids a join.
    all_stats = cell_stats.unionByName(
        df.select(key, label, *_summarize_all_rows(df, label))
    )
    votes = all_stats.select(
        key, label, F.inline_outer(_leave_one_out_votes(F.col(label)))
    )
    vote_totals = votes.groupBy(key, label, "name").agg(F.sum("votes").alias("votes"))
    prediction = F.max(F.struct("votes", "name"))["name"]
    return vote_totals.groupBy(key, label).agg(prediction.alias("predicted"))


def _grid_cell_id(grid: int, width: float, features: Sequence[str]) -> Column:
    rng = Random(grid)
    buckets = [F.floor(F.col(name) / width + rng.random()) for name in features]
    # Map nulls to a sentinel bucket, because xxhash64 would otherwise skip them.
    return F.xxhash64(
        F.lit(grid), *(F.coalesce(bucket, F.lit(0.5)) for bucket in buckets)
    )


def _summarize_cells(row_cells: DataFrame, label: str) -> DataFrame:
    """Return each cell's `labelled` count and top labels, with one extra for leave-one-out."""
    counts = (
        row_cells.dropna(subset=label)
        .groupBy("cell", F.col(label).alias("name"))
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.desc("count"), F.desc("name"))
    )
    top_label = F.when(rank <= LABELS_PER_VOTE + 1, F.struct("count", "name"))
    return (
        counts.withColumn("leader", top_label)
        .groupBy("cell")
        .agg(
            F.sum("count").alias("labelled"), F.collect_list("leader").alias("leaders")
        )
    )


def _summarize_all_rows(df: DataFrame, label: str) -> list[Column]:
    """Summarize all rows as a single cell and return the result as literal columns."""
    summary = _summarize_cells(df.withColumn("cell", F.lit(0)), label).drop("cell")
    labelled_count, top_labels = summary.first() or (0, [])
    values = F.lit(labelled_count), F.array(
        *(F.struct(*map(F.lit, entry)) for entry in top_labels)
    )
    pairs = zip(values, summary.schema, strict=True)
    return [value.cast(field.dataType).alias(field.name) for value, field in pairs]


def _leave_one_out_votes(row_label: Column) -> Column:
    """Return a cell's votes excluding the current row, in integer millionths so sums are exact."""
    neighbour_count = F.col("labelled") - row_label.isNotNull().cast("int")

    def to_vote(entry: Column) -> Column:
        count = entry["count"] - entry["name"].eqNullSafe(row_label).cast("int")
        weight = F.ceil(count * 1e6 / (neighbour_count + ABSTENTIONS))
        return F.when(
            count > 0, F.struct(weight.alias("votes"), entry["name"].alias("name"))
        )

    return F.slice(
        F.sort_array(F.transform("leaders", to_vote), asc=False), 1, LABELS_PER_VOTE
    )
