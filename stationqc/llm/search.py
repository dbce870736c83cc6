"""Exact top-k maximum inner product search.

The top level of a cover tree partitions the vectors into cells. Large cells are hash-partitioned into blocks by id,
so duplicate vectors do not cause skew, and each block is indexed once as a cover tree. Each query first probes one
block of its best-scoring cell to get a lower bound on its kth score. It is then routed only to cells whose upper
bound, derived from the centre and radius, reaches that score. Queries routed to a cell together are indexed in
their own tree and searched against the cell's block trees by dual-tree traversal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    get,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from stationqc.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch, build_tree
from stationqc.llm.selection import group_count, hash_bucket
from stationqc.llm.vectors import StoredVectors, as_matrix, store_vectors
from stationqc.llm.words import counts_to_offsets
from stationqc.sources.scratch import materialize

SAMPLE_PER_CELL = 8

_CELLS_PER_BLOCK = 2
_TILE_POINTS = 1024


def _assign_centres(
    points: np.ndarray, centres: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Assign each point to the centre that maximizes the inner product minus the centre's penalty."""
    tiles = np.array_split(points, group_count(len(points), _TILE_POINTS))
    return np.concatenate(
        [(tile @ centres.T - penalties).argmax(axis=1) for tile in tiles]
    )


def _sample_farthest_centres(
    vectors: DataFrame, max_centres: int, dimensions: int
) -> np.ndarray:
    """Select up to ``max_centres`` points from a deterministic sample by farthest-first traversal."""
    sample = (
        vectors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(SAMPLE_PER_CELL * max_centres)
        .toArrow()
    )
    points = (
        as_matrix(sample["vector"], dimensions).astype(np.float64)
        if len(sample)
        else np.zeros((1, dimensions))
    )
    centre_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(centre_indices) < max_centres and min_distances.max() > 0:
        centre_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[centre_indices[-1]], axis=1)
        )
    return points[centre_indices]


@dataclass(frozen=True)
class Cells:
    """Cell metadata used to route queries.

    Cell ``n`` contains blocks ``range(blocks[n], blocks[n + 1])``, whose vectors lie within ``radii[n]`` of its centre.
    """

    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    def most_promising(self, points: np.ndarray) -> Iterator[tuple[range, np.ndarray]]:
        """Assign points to their best-scoring non-empty cell, yielding its first block and a mask of those points."""
        best_cells = _assign_centres(
            points, self.centres, np.where(np.diff(self.blocks), 0, np.inf)
        )
        return (
            (range(self.blocks[cell], self.blocks[cell] + 1), best_cells == cell)
            for cell in np.unique(best_cells)
        )

    def hopeful(
        self, points: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[range, np.ndarray]]:
        """Yield each candidate cell's blocks and a mask of the points that could score above their threshold in it."""
        norms = np.linalg.norm(points := points.astype(np.float64), axis=1)
        for cell in np.flatnonzero(np.diff(self.blocks)):
            centre = self.centres[cell]
            radius = self.radii[cell]
            padded_radius = radius + 1e-9 * (np.linalg.norm(centre) + radius)
            if np.any(mask := points @ centre + norms * padded_radius >= thresholds):
                yield range(*self.blocks[cell : cell + 2]), mask


def build_index(
    vectors: StoredVectors,
    dimensions: int,
    block_values: int,
    leaf_size: int,
    max_cells: int,
) -> tuple[Cells, DataFrame]:
    """Partition ``vectors`` into cells, returning the cell metadata and a materialized ``tree`` for each ``block``."""
    rows_per_block = max(1, block_values // dimensions)
    target_cells = min(
        max_cells, _CELLS_PER_BLOCK * group_count(vectors.count, rows_per_block)
    )
    centres = _sample_farthest_centres(vectors.rows, target_cells, dimensions)

    def assign_cells(vector_batch: pa.Array) -> pa.Array:
        points = as_matrix(vector_batch, dimensions)
        cell_ids = _assign_centres(points, centres, np.square(centres).sum(axis=1) / 2)
        distances = np.linalg.norm(points - centres[cell_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cell_ids.astype(np.int32), distances], ["cell", "distance"]
        )

    def index_block(rows: pa.Table) -> pa.Table:
        tree = build_tree(
            rows["vec_id"].to_numpy(), as_matrix(rows["vector"], dimensions), leaf_size
        )
        return pa.table({"block": rows["block"][:1], "tree": [tree.to_bytes()]})

    assignment = arrow_udf(assign_cells, "struct<cell: int, distance: double>")(
        "vector"
    )
    with_cells = materialize(
        vectors.rows.withColumn("place", assignment).select(
            "vec_id", "vector", "place.*"
        ),
        "cells",
    )
    radii = np.zeros(len(centres))
    block_counts = np.zeros(len(centres), np.int64)
    for cell, count, radius in (
        with_cells.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        radii[cell], block_counts[cell] = radius, group_count(count, rows_per_block)
    cells = Cells(centres, radii, counts_to_offsets(block_counts))
    start, end = (get(lit(cells.blocks), col("cell") + offset) for offset in (0, 1))
    with_blocks = with_cells.select(
        "vec_id",
        "vector",
        (start + pmod(xxhash64("vec_id"), end - start)).alias("block"),
    )
    return cells, materialize(
        with_blocks.groupBy("block").applyInArrow(
            index_block, "block long, tree binary"
        ),
        "trees",
    )


def route_queries(queries: DataFrame, cells: Cells, leaf_size: int) -> DataFrame:
    """Emit a ``query_tree`` and its score thresholds (``bars``) for each query ``group`` and ``block`` to search.

    If there is no threshold column (``bar``), each query is routed only to the first block of its best-scoring cell.
    """
    has_thresholds = "bar" in queries.columns

    def route_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("vec_id")
        previous_mask = None
        ids = rows["vec_id"].to_numpy()
        points = as_matrix(rows["vector"], cells.centres.shape[1])
        thresholds = (
            rows["bar"].fill_null(NO_SCORE).to_numpy()
            if has_thresholds
            else np.full(len(ids), NO_SCORE)
        )
        for blocks, mask in (
            cells.hopeful(points, thresholds)
            if has_thresholds
            else cells.most_promising(points)
        ):
            if not np.array_equal(mask, previous_mask):
                tree = build_tree(ids[mask], points[mask], leaf_size)
                previous_mask = mask
                payload = {
                    "query_tree": [tree.to_bytes()],
                    "bars": [thresholds[np.searchsorted(ids, tree.ids)]],
                }
            yield from (
                pa.record_batch({"block": [block], **payload}) for block in blocks
            )

    return queries.groupBy("group").applyInArrow(
        route_group, "block long, query_tree binary, bars array<long>"
    )


def _search_top_k(routed_queries: DataFrame, trees: DataFrame, k: int) -> DataFrame:
    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for thresholds, *tree_pair in zip(
                batch["bars"], batch["query_tree"], batch["tree"]
            ):
                thresholds = thresholds.values.to_numpy()
                top_k = DualTreeSearch(
                    *(CoverTree.from_bytes(tree.as_py()) for tree in tree_pair),
                    k,
                    thresholds,
                )
                is_match = top_k.scores > thresholds[:, None]
                query_ids = np.repeat(top_k.queries.ids, is_match.sum(axis=1))
                yield pa.record_batch(
                    {
                        "query_id": query_ids,
                        "vec_id": top_k.ids[is_match],
                        "score": top_k.scores[is_match],
                    }
                )

    candidates = (
        routed_queries.hint("merge")
        .join(trees, "block")
        .mapInArrow(search_blocks, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_values: int = 1 << 19,
    leaf_size: int = 64,
    max_cells: int = 2048,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. Queries never match their own id, and ties are
    broken by the smaller id. Rows with a null id, vector or component are ignored. For duplicate ids, the smallest
    vector is kept. Short and empty vectors are zero-padded. If either input is empty, the result is empty.
    Scores are exact: the job fails if a vector's squared norm overflows 64 bits.

    Each block holds at most roughly ``block_values`` components. Up to ``max_cells`` centres are selected from a
    sample of eight rows per cell; they affect only pruning efficiency, never the result.
    """
    queries = store_vectors(queries)
    vectors = store_vectors(vectors)
    dimensions = max(queries.dimensions, vectors.dimensions, 1)
    cells, trees = build_index(vectors, dimensions, block_values, leaf_size, max_cells)
    group = hash_bucket(group_count(queries.count * dimensions, block_values), "vec_id")
    grouped_queries = queries.rows.withColumn("group", group)
    initial_matches = _search_top_k(
        route_queries(grouped_queries, cells, leaf_size), trees, k
    )
    thresholds = initial_matches.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score - 1 AS bar"
    )
    return _search_top_k(
        route_queries(
            grouped_queries.join(thresholds, "vec_id", "left"), cells, leaf_size
        ),
        trees,
        k,
    )
