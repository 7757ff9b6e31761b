"""Group near-duplicate documents by Jaccard similarity of word shingles, with no false negatives.

1. Filter out documents with too many unique shingles to match any other document.
2. Deduplicate the remaining texts, so exact duplicates share one shingle set.
3. Apply prefix filtering: with shingles ordered from rare to frequent, similar sets share a prefix
   shingle. Each such shingle assigns its sets to the cell of the largest one, so similar sets share
   at least one cell, and near-duplicates, which share most shingles, end up in only a few.
4. Build an inverted index per cell and find edges with T-occurrence search (see `divide_skip`).
5. Search oversized cells in overlapping blocks, which connects most near-duplicates in linear time.
   Only sets still outside the cell's largest component are then matched against all its blocks.

Grouping needs only a spanning subset of the edges. Listing all pairs compares every block of a cell
with every other.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.ratios import integer_divide
from ordermart.llm.blocks import TILE_KEYS, assign_tiles, with_component_ids
from ordermart.llm.corpus import sanitized_text
from ordermart.llm.divide_skip import all_links, find_spanning_edges
from ordermart.llm.shingles import count_shingles, shingle_set
from ordermart.operators.components import connected_components
from ordermart.operators.joins import (
    anti_join,
    broadcast_if_small,
    lookup,
    prefilter,
    semi_join,
)
from ordermart.sources.scratch import Scratch, materialize

# Shingles in at most this many sets are treated as equally rare, so most skip the frequency join.
RARE_SHINGLE_MAX_SETS = 8


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for matching sets of `width`-word shingles with Jaccard similarity >= `percent`.

    A block holds about `block_sets` sets or `block_shingles` shingles; these do not affect results.
    """

    width: int = 5
    percent: int = 80
    block_sets: int = 256
    block_shingles: int = 2**20


def find_near_duplicate_groups(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Group documents with similar `text` and return `n_shingles` and `component_id` per `doc_id`.

    `component_id` is the smallest id in the connected component. A text shorter than the shingle
    width has a single shingle. A text that is null or has no words has none and matches nothing.
    The threshold is inclusive. Rows sharing an id form one document, which matches on any of its
    texts and reports the largest shingle count. Rows with a null id are dropped. Shingles are
    compared by their 64-bit hashes.
    """
    counts, candidates = _prefilter_candidates(documents, config)
    with Scratch(documents.sparkSession) as scratch:
        sets, duplicate_edges = _build_distinct_sets(candidates, config, scratch)
        members = scratch.materialize(
            _assign_cell_members(_build_prefixes(sets, config, scratch), config)
        )
        edges = scratch.materialize(_find_edges_within_blocks(members, sets, config))
        oversized_cells = members.filter(F.col("member_blocks") > 1)
        if not oversized_cells.isEmpty():
            edges = edges.union(
                _find_remaining_edges(oversized_cells, edges, sets, config, scratch)
            )
        return with_component_ids(
            counts.drop("unique"), "doc_id", edges.union(duplicate_edges)
        )


def find_near_duplicate_pairs(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each matching pair of distinct texts once, with `first` < `second`.

    Matching follows `find_near_duplicate_groups`. Each text is identified by its smallest `doc_id`,
    so exact duplicates add no pairs, nor do texts with the same id. A group of n near-duplicates has
    up to n * (n - 1) / 2 pairs, and runtime grows in proportion.
    """
    _, candidates = _prefilter_candidates(documents, config)
    with Scratch(documents.sparkSession) as scratch:
        sets, _ = _build_distinct_sets(candidates, config, scratch)
        cells = scratch.materialize(
            _assign_cell_members(_build_prefixes(sets, config, scratch), config)
        )
        members = cells.withColumn("query_blocks", F.col("member_blocks"))
        tiles = _with_shingles(
            scratch.materialize(assign_tiles(members, members, "set_id")), sets
        )
        return materialize(
            _search_blocks(
                tiles, ["cell", *TILE_KEYS], config.percent, all_links
            ).distinct()
        )


def remove_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep rows whose `doc_id` is null or the smallest in its group, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, config)
        .filter("doc_id > component_id")
        .select("doc_id")
    )
    return anti_join(documents, materialize(duplicate_ids))


def _prefilter_candidates(
    documents: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return shingle counts for all documents, and the texts that share enough shingles to match."""
    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text()).dropna(
        subset="doc_id"
    )
    counts = materialize(count_shingles(texts, config.width))
    size = F.col("n_shingles")
    is_candidate = (size > 0) & (
        100 * (size - F.col("unique")) >= config.percent * size
    )
    return counts, semi_join(texts, counts.filter(is_candidate).select("doc_id"))


def _build_distinct_sets(
    texts: DataFrame, config: JaccardJoinConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return one shingle set per distinct text, and edges from its ids to the smallest (`node`)."""
    hashed = scratch.materialize(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    distinct_texts = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("text").alias("text")
    )
    shingled = distinct_texts.withColumn(
        "shingles", shingle_set(F.col("text"), config.width)
    ).drop("text")
    set_columns = {
        "set_id": F.monotonically_increasing_id(),
        "size": F.size("shingles").cast("long"),
    }
    sets = scratch.materialize(shingled.withColumns(set_columns))
    doc_nodes = lookup(hashed.drop("text"), sets.select("digest", "node"), "digest")
    return sets, scratch.materialize(doc_nodes.select("doc_id", "node"))


def _build_prefixes(
    sets: DataFrame, config: JaccardJoinConfig, scratch: Scratch
) -> DataFrame:
    """Return each set's prefix: enough of its rarest shingles to share one with every similar set.

    In the smaller of two similar sets, that shared shingle is among those flagged `is_early`.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count()
    frequent_shingles = scratch.materialize(
        frequencies.filter(F.col("count") > RARE_SHINGLE_MAX_SETS)
    )
    candidate_postings = prefilter(
        postings, frequent_shingles.select("shingle"), frequent_shingles.count()
    )
    frequent_postings = lookup(candidate_postings, frequent_shingles, "shingle")
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    tails = frequent_postings.groupBy("set_id").agg(by_frequency.alias("tail"))

    def prefix_length(numerator: int, denominator: int) -> Column:
        min_overlap = integer_divide(
            numerator * F.col("size") + denominator - 1, F.lit(denominator)
        )
        return (F.col("size") - min_overlap + 1).cast("int")

    tail = F.coalesce("tail", F.array())
    prefix = F.slice(
        F.concat(F.array_except("shingles", tail), tail),
        1,
        prefix_length(config.percent, 100),
    )
    prefixes = sets.join(tails, "set_id", "left").select(
        "set_id", "node", "size", F.posexplode(prefix).alias("position", "shingle")
    )
    is_early = F.col("position") < prefix_length(
        2 * config.percent, 100 + config.percent
    )
    return scratch.materialize(
        prefixes.withColumn("is_early", is_early).drop("position")
    )


def _assign_cell_members(prefixes: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the sets in each `cell` and the number of blocks to split it into (`member_blocks`)."""
    shingle_cells = prefixes.groupBy("shingle").agg(
        F.max(F.struct("size", "set_id"))["set_id"].alias("cell"),
        ((F.count("*") > 1) & F.bool_or("is_early")).alias("may_link"),
    )
    assignments = lookup(
        prefixes, shingle_cells.filter("may_link").drop("may_link"), "shingle"
    )
    members = assignments.select("cell", "set_id", "node", "size").distinct()
    return lookup(members, _count_blocks(members, config, "member_blocks"), "cell")


def _count_blocks(
    members: DataFrame, config: JaccardJoinConfig, output_column: str
) -> DataFrame:
    required_blocks = F.greatest(
        F.count("*") / config.block_sets, F.sum("size") / config.block_shingles
    )
    return members.groupBy("cell").agg(F.ceil(required_blocks).alias(output_column))


def _find_edges_within_blocks(
    members: DataFrame, sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Find spanning edges within each block.

    Cells that fit in one block are searched fully. In oversized cells, each set is hashed to up to
    two blocks.
    """
    n_blocks = 2 * F.col("member_blocks") - 1
    hashed_blocks = [
        F.pmod(F.xxhash64("node", F.lit(seed)), n_blocks) for seed in (0, 1)
    ]
    block_ids = F.array_distinct(F.array(*hashed_blocks))
    assignments = _with_shingles(members, sets).withColumn(
        "block", F.explode(block_ids)
    )
    queries = assignments.select(
        "cell", "block", "node", "shingles", F.lit(True).alias("is_query")
    )
    return _find_spanning_matches(
        queries, ["cell", "block"], config.percent, among_queries=True
    )


def _find_remaining_edges(
    oversized_cells: DataFrame,
    edges: DataFrame,
    sets: DataFrame,
    config: JaccardJoinConfig,
    scratch: Scratch,
) -> DataFrame:
    """Find missing edges in oversized cells. Each has a node outside its cell's largest component."""
    with_components = lookup(
        oversized_cells, connected_components(edges), "node", "left"
    )
    relabeled = with_components.withColumn(
        "node", F.coalesce("component", "node")
    ).drop("component")
    members = scratch.materialize(relabeled)
    component_sizes = members.groupBy("cell", "node").count()
    largest_components = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "node"))["node"].alias("node")
    )
    remaining_members = scratch.materialize(
        lookup(members, largest_components, ["cell", "node"], "anti")
    )

    query_blocks = _count_blocks(remaining_members, config, "query_blocks")
    queries, members = (
        lookup(side, query_blocks, "cell") for side in (remaining_members, members)
    )
    tiles = scratch.materialize(assign_tiles(queries, members, "set_id"))
    return _find_spanning_matches(
        _with_shingles(tiles, sets),
        ["cell", *TILE_KEYS],
        config.percent,
        among_queries=False,
    )


def _with_shingles(materialized_df: DataFrame, sets: DataFrame) -> DataFrame:
    return broadcast_if_small(materialized_df).join(
        sets.select("set_id", "shingles"), "set_id"
    )


def _find_spanning_matches(
    df: DataFrame, block_keys: list[str], percent: int, among_queries: bool
) -> DataFrame:
    """Connect each query's `node` to matching queries if `among_queries`, else to matching members."""

    def find_edges(
        sets: list[np.ndarray], nodes: np.ndarray, query_count: int, percent: int
    ) -> list:
        return find_spanning_edges(
            sets, nodes, query_count, 0 if among_queries else query_count, percent
        )

    return _search_blocks(df, block_keys, percent, find_edges)


def _search_blocks(
    df: DataFrame, block_keys: list[str], percent: int, find_edges: Callable
) -> DataFrame:
    """Apply `find_edges` to each block's sets, nodes and query count, and return the edges."""

    def search_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_query", "descending")])
        query_count = pc.sum(table["is_query"]).as_py()
        sets = [shingles.values.to_numpy() for shingles in table["shingles"]]
        edges = find_edges(sets, table["node"].to_numpy(), query_count, percent)
        endpoints = [
            pa.array([edge[side] for edge in edges], pa.int64()) for side in (0, 1)
        ]
        return pa.table(endpoints, ["first", "second"])

    return df.groupBy(*block_keys).applyInArrow(search_block, "first long, second long")
