"""Near-duplicate detection for embeddings using an inverted multi-index.

Each vector is assigned to its nearest cell and also probes the next nearest (see `multi_index`).
Within a cell, queries are compared exactly with members that have a greater id, so each pair is
compared at most once and matches are counted locally without materializing the pairs. Identical
vectors are deduplicated before the search. All vectors in a dense cluster (the `crowd` column) match
each other, so those matches are counted without any comparison.

The probe count is tuned empirically: a sample of trial vectors is compared with all other vectors,
and the count is increased until the search finds enough of their true neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import inf, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.llm.arrays import unflatten_lists
from ordermart.llm.blocks import TILE_KEYS, assign_tiles, with_component_ids
from ordermart.llm.corpus import deterministic_uniform
from ordermart.llm.multi_index import MultiIndex, l2_normalize
from ordermart.operators.components import local_components
from ordermart.operators.joins import broadcast_if_small, lookup
from ordermart.sources.scratch import Scratch, materialize

# Minimum number of sampled vectors per centroid. An undersized sample results in larger cells.
_SAMPLES_PER_CENTROID = 16

# Measured recall must exceed the target by this many standard errors.
_RECALL_MARGIN = 2

# Batch size for comparing vectors with the trial vectors and computing required probe counts.
_BATCH_ROWS = 512

_CELL_KEYS = ["length", "cell"]


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for finding pairs with cosine similarity >= `threshold` at a target `recall`.

    The codebooks are fitted on a sample of at most `sample_values` scalar values and sized for about
    `cell_rows` vectors per cell. Larger cells are compared in blocks of about `block_rows`. Recall is
    measured on all ground-truth pairs of about `trial_rows` vectors, also capped by `sample_values`.
    """

    threshold: float = 0.95
    recall: float = 0.97
    sample_values: int = 2**22
    cell_rows: int = 256
    block_rows: int = 2048
    trial_rows: int = 4096


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Group near-duplicate `embedding`s and return `n_links`, `component_id` and `kept` per `vec_id`.

    `n_links` is the number of other vectors that match directly. `component_id` is the smallest id
    in the connected component, and that vector is kept. Cosine similarity is computed in double
    precision, and no match is below the threshold. Vectors that are null, empty or zero, or contain
    a null, infinite or NaN element, match nothing. Vectors of different dimensions never match.
    Duplicate ids resolve to the greatest vector, and rows with a null id are dropped.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < inf)
    valid_embedding = F.when(
        is_finite & F.exists(embedding, lambda x: x != 0), embedding
    )
    cleaned = embeddings.select(
        F.col("vec_id").cast("long"), valid_embedding.alias("embedding")
    )
    by_id = (
        cleaned.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max(embedding).alias("embedding"))
    )

    with Scratch(embeddings.sparkSession) as scratch:
        vectors = scratch.materialize(by_id)
        by_embedding = vectors.dropna().groupBy("embedding")
        deduplicated = by_embedding.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        distinct_vectors = scratch.materialize(
            deduplicated.withColumn("length", F.size(embedding))
        )
        index = _tune_probe_count(
            _fit_index(distinct_vectors, config), distinct_vectors, config
        )
        assigned_vectors = scratch.materialize(_assign_cells(distinct_vectors, index))
        matches = _link_within_cells(assigned_vectors, config, scratch).unionByName(
            _link_within_dense_clusters(assigned_vectors)
        )
        matches = scratch.materialize(matches)

        node_totals = matches.groupBy("node").agg(F.sum("links").alias("links"))
        with_totals = lookup(
            vectors,
            distinct_vectors.join(node_totals, "node", "left"),
            "embedding",
            "left",
        )
        n_links = F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)
        match_counts = materialize(
            with_totals.select("vec_id", n_links.alias("n_links"), "node")
        )
        edges = matches.select("node", "component").union(
            match_counts.select("vec_id", "node")
        )
        components = with_component_ids(match_counts.drop("node"), "vec_id", edges)
    return components.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _fit_index(distinct_vectors: DataFrame, config: CosineSearchConfig) -> MultiIndex:
    """Fit an index on a sample of the vectors with the most common dimension."""
    most_common = (
        distinct_vectors.groupBy("length")
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return MultiIndex.fit(np.eye(2), 1, config.threshold, config.recall)
    dim, n_vectors = most_common
    sample_rows = max(config.sample_values // dim, 1)
    candidates = distinct_vectors.filter(F.col("length") == dim).withColumn(
        "draw", deterministic_uniform("node")
    )
    sample = (
        candidates.filter(F.col("draw") < 0.9 * sample_rows / n_vectors)
        .limit(sample_rows)
        .toArrow()
    )
    n_centroids = (
        min(isqrt(n_vectors // config.cell_rows), len(sample) // _SAMPLES_PER_CENTROID)
        + 1
    )
    unit_vectors = _extract_unit_vectors(sample.sort_by("draw"), dim)
    return MultiIndex.fit(unit_vectors, n_centroids, config.threshold, config.recall)


def _tune_probe_count(
    index: MultiIndex, distinct_vectors: DataFrame, config: CosineSearchConfig
) -> MultiIndex:
    """Return the index with enough probes to reach the target recall on sampled trial vectors.

    The target must be met both across all ground-truth pairs and on average per vector, so the many
    easy pairs of a dense cluster cannot mask misses in sparse regions. The probe count never drops
    below the index's own estimate, which is also the fallback if no trial vector has a neighbour.
    """
    n_vectors, n_values = distinct_vectors.agg(F.count("*"), F.sum("length")).first()
    if not n_vectors:
        return index
    sample_fraction = min(
        config.trial_rows / n_vectors, config.sample_values / n_values
    )
    trials = distinct_vectors.filter(
        deterministic_uniform(F.lit("trial"), "node") < sample_fraction
    ).toArrow()
    grouped = _count_ground_truth_pairs(distinct_vectors, trials, index).groupBy(
        "trial", "visits"
    )
    pair_counts = grouped.agg(F.sum("pairs").alias("pairs"))
    pair_fraction = F.col("pairs") / F.sum("pairs").over(Window.partitionBy("trial"))
    recall_gains = (
        pair_counts.withColumn("part", pair_fraction)
        .groupBy("visits")
        .sum("pairs", "part")
        .collect()
    )
    if not recall_gains:
        return index

    probe_counts, *weights = zip(*sorted(recall_gains), strict=True)
    cumulative_gains = np.cumsum(weights, axis=1)
    standard_error = sqrt(config.recall * (1 - config.recall) / cumulative_gains[1, -1])
    target_recall = min(config.recall + _RECALL_MARGIN * standard_error, 1)
    meets_target = (cumulative_gains >= target_recall * cumulative_gains[:, -1:]).all(
        axis=0
    )
    return replace(index, visits=max(index.visits, probe_counts[meets_target.argmax()]))


def _count_ground_truth_pairs(
    distinct_vectors: DataFrame, trials: pa.Table, index: MultiIndex
) -> DataFrame:
    """Count ground-truth `pairs` per batch, by `trial` vector and required probe count (`visits`).

    Pairs within a dense cluster need no probes and are excluded.
    """

    def extract_arrays(
        rows: pa.Table | pa.RecordBatch, dim: int
    ) -> tuple[np.ndarray, ...]:
        unit_vectors = _extract_unit_vectors(rows, dim)
        nearest_cells = index.nearest_cells(unit_vectors, 1)[:, 0]
        return (
            rows["node"].to_numpy(),
            unit_vectors,
            nearest_cells,
            index.crowd_of(unit_vectors),
        )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trials_by_dim = {
            dim: extract_arrays(trials.filter(pc.equal(trials["length"], dim)), dim)
            for dim in trials["length"].unique().to_pylist()
        }
        for batch in batches:
            for dim in trials_by_dim.keys() & batch["length"].unique().to_pylist():
                same_dim_rows = pa.table(batch).filter(pc.equal(batch["length"], dim))
                for rows in same_dim_rows.to_batches(max_chunksize=_BATCH_ROWS):
                    yield from _count_pairs_in_memory(
                        trials_by_dim[dim], extract_arrays(rows, dim), index
                    )

    return distinct_vectors.mapInArrow(
        count_pairs, "trial long, visits long, pairs long"
    )


def _count_pairs_in_memory(
    trials: tuple[np.ndarray, ...],
    candidates: tuple[np.ndarray, ...],
    index: MultiIndex,
) -> Iterator[pa.RecordBatch]:
    """Count ground-truth pairs between two (ids, unit vectors, cells, dense clusters) tuples."""
    (ids, unit_vectors, _, clusters), (
        candidate_ids,
        candidate_vectors,
        _,
        candidate_clusters,
    ) = (trials, candidates)
    trial_idx, candidate_idx = np.nonzero(
        unit_vectors @ candidate_vectors.T >= index.threshold
    )
    needs_probe = (clusters[trial_idx] < 0) | (
        clusters[trial_idx] != candidate_clusters[candidate_idx]
    )
    endpoints = np.stack([trial_idx, len(ids) + candidate_idx])[
        :, needs_probe & (ids[trial_idx] != candidate_ids[candidate_idx])
    ]
    if not endpoints.size:
        return

    # As in the actual search, the vector with the smaller id must probe the other vector's cell.
    ids, unit_vectors, nearest_cells, _ = map(
        np.concatenate, zip(trials, candidates, strict=True)
    )
    query_idx, member_idx = np.where(
        ids[endpoints[0]] < ids[endpoints[1]], endpoints, endpoints[::-1]
    )
    probe_keys = nearest_cells[member_idx].astype(np.int64) * len(ids) + query_idx
    unique_probes, pair_to_probe = np.unique(probe_keys, return_inverse=True)
    chunks = np.array_split(unique_probes, len(unique_probes) // _BATCH_ROWS + 1)
    required_probes = np.concatenate(
        [
            index.visits_to(unit_vectors[chunk % len(ids)], chunk // len(ids))
            for chunk in chunks
        ]
    )
    group_keys, pair_counts = np.unique(
        required_probes[pair_to_probe] * len(ids) + endpoints[0], return_counts=True
    )
    probe_counts, group_trial_idx = np.divmod(group_keys, len(ids))
    yield pa.record_batch(
        {"trial": ids[group_trial_idx], "visits": probe_counts, "pairs": pair_counts}
    )


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return l2_normalize(pc.list_flatten(rows["embedding"]).to_numpy().reshape(-1, dim))


def _assign_cells(distinct_vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Add the `cells` each vector probes, starting with its own, and its dense cluster (`crowd`)."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["length"].unique().to_pylist():
                same_dim_rows = pa.table(batch).filter(pc.equal(batch["length"], dim))
                for rows in same_dim_rows.to_batches(max_chunksize=1024):
                    unit_vectors = _extract_unit_vectors(rows, dim)
                    cells = index.nearest_cells(unit_vectors, index.visits).ravel()
                    cell_lists = unflatten_lists(
                        cells, np.arange(len(rows) + 1) * index.visits
                    )
                    clusters = pa.array(index.crowd_of(unit_vectors), pa.int32())
                    yield rows.append_column("cells", cell_lists).append_column(
                        "crowd", clusters
                    )

    added_fields = StructType.fromDDL("cells array<int>, crowd int")
    return distinct_vectors.mapInArrow(
        assign_batches, StructType([*distinct_vectors.schema, *added_fields])
    )


def _link_within_dense_clusters(assigned_vectors: DataFrame) -> DataFrame:
    members = assigned_vectors.filter(F.col("crowd") >= 0).select(
        "crowd", "node", "copies"
    )
    clusters = members.groupBy("crowd").agg(
        F.min("node").alias("component"), F.sum("copies").alias("all")
    )
    match_count = F.col("all") - F.col("copies")
    return lookup(members, clusters, "crowd").select(
        "node", "component", match_count.alias("links")
    )


def _link_within_cells(
    assigned_vectors: DataFrame, config: CosineSearchConfig, scratch: Scratch
) -> DataFrame:
    """Return the match count (`links`) and local `component` of each matched `node`, per tile."""
    # Each cell has one inverted `list` per dense cluster, plus one for unclustered vectors.
    # Vectors in a dense cluster skip their own cluster's list.
    members = assigned_vectors.withColumns(
        {"cell": F.col("cells")[0], "list": F.col("crowd")}
    ).drop("cells")
    probes = assigned_vectors.withColumn("cell", F.explode("cells")).drop("cells")
    needs_probe = (F.col("list") < 0) | (F.col("list") != F.col("crowd"))

    member_blocks = F.ceil(F.count("*") / config.block_rows).alias("member_blocks")
    query_blocks = F.ceil(F.sum("count") / config.block_rows).alias("query_blocks")
    list_sizes = members.groupBy(*_CELL_KEYS, "list").agg(member_blocks)
    probed_lists = (
        probes.groupBy(*_CELL_KEYS, "crowd")
        .count()
        .join(list_sizes, _CELL_KEYS)
        .filter(needs_probe)
    )
    block_counts = broadcast_if_small(
        scratch.materialize(probed_lists.groupBy(*list_sizes.columns).agg(query_blocks))
    )

    threshold = config.threshold

    def match_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
        query_vectors, member_vectors = (
            _extract_unit_vectors(side, tile["length"][0].as_py()) for side in sides
        )
        ids, copies = (
            [side[column].to_numpy() for side in sides] for column in ("node", "copies")
        )
        query_idx, member_idx = np.nonzero(
            (query_vectors @ member_vectors.T >= threshold) & (ids[0][:, None] < ids[1])
        )
        nodes, components = local_components(ids[0][query_idx], ids[1][member_idx])
        match_counts = np.zeros(len(nodes), np.int64)
        np.add.at(
            match_counts,
            np.searchsorted(nodes, ids[0])[query_idx],
            copies[1][member_idx],
        )
        np.add.at(
            match_counts,
            np.searchsorted(nodes, ids[1])[member_idx],
            copies[0][query_idx],
        )
        return pa.table({"node": nodes, "component": components, "links": match_counts})

    queries = probes.join(block_counts, _CELL_KEYS).filter(needs_probe)
    tiles = assign_tiles(
        queries, members.join(block_counts, [*_CELL_KEYS, "list"]), "node"
    )
    grouped = tiles.groupBy(*_CELL_KEYS, "list", *TILE_KEYS)
    return grouped.applyInArrow(match_tile, "node long, component long, links long")
