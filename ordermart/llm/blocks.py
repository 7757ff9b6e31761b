"""Similarity join helpers for tiling comparisons into bounded blocks and labelling components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.components import connected_components
from ordermart.operators.joins import lookup

TILE_KEYS = ("query_block", "member_block")


def assign_tiles(
    queries_df: DataFrame, members_df: DataFrame, id_column: str
) -> DataFrame:
    """Assign rows to tiles so that each query-member pair in a cell shares exactly one tile.

    Both inputs must have the same columns, including the per-cell counts `query_blocks` and
    `member_blocks`. The result replaces those two with the `TILE_KEYS` columns and `is_query`.
    """

    def hash_to_block(side: str) -> Column:
        return F.pmod(F.xxhash64(id_column), f"{side}_blocks")

    def explode_blocks(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1))

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        blocked_df = df.withColumns(
            {f"{side}_block": hash_to_block(side), "is_query": F.lit(side == "query")}
        )
        return blocked_df.withColumn(f"{other_side}_block", explode_blocks(other_side))

    tiled_df = assign_blocks(queries_df, "query", "member").unionByName(
        assign_blocks(members_df, "member", "query")
    )
    return tiled_df.drop("query_blocks", "member_blocks")


def with_component_ids(df: DataFrame, id_column: str, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest ID in each row's connected component.

    `edges_df` is a two-column edge list. Rows without edges use their own ID.
    """
    components_df = connected_components(edges_df)
    min_ids_df = components_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    mapping_df = lookup(components_df, min_ids_df, "component").select(
        "node", "component_id"
    )
    joined_df = lookup(
        df, mapping_df.withColumnRenamed("node", id_column), id_column, "left"
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", id_column))
