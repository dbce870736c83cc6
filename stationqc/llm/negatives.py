"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Anchors and candidates are hash-partitioned into blocks by id, so frequent labels and duplicate vectors cause no
skew. Each task multiplies an anchor block by a candidate block in chunks, using a residue number system, and keeps
only the top k rows per anchor and score window. The first pass finds the positives, which set the second's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from stationqc.llm.batches import deserialize_batch, serialize_batch
from stationqc.llm.residues import inner_products, select_primes, to_residues
from stationqc.llm.selection import group_count, hash_bucket
from stationqc.llm.vectors import as_matrix, store_vectors
from stationqc.sources.scratch import materialize

LEAST, GREATEST = -(2**63), 2**63 - 1

_STRIP_ANCHORS, _STRIP_ROWS = 128, 1024


class WindowedTopK:
    """Running top ``k`` rows per anchor and score window ``[low, high]``, by descending score, then ascending id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int) -> None:
        self._low, self._high = low, high
        self.scores = np.full((*low.shape, k), LEAST)
        self.ids = np.full((*low.shape, k), GREATEST)

    def offer(self, scores: np.ndarray, ids: np.ndarray, mask: np.ndarray) -> None:
        """Update the top k with all anchors' ``scores`` against the rows ``ids``, for pairs selected by ``mask``."""
        kth_score = self.scores[..., -1]
        kth_id = self.ids[..., -1]
        low = np.maximum(self._low, kth_score)
        in_range = (scores >= low.min(axis=1, keepdims=True)) & (
            scores <= self._high.max(axis=1, keepdims=True)
        )
        anchor, row = np.nonzero(in_range & mask)
        score = scores[anchor, row, None]
        candidate_id = ids[row, None]
        outranks_kth = (score > kth_score[anchor]) | (candidate_id < kth_id[anchor])
        accepted, window = np.nonzero(
            (score >= low[anchor]) & (score <= self._high[anchor]) & outranks_kth
        )
        if not len(accepted):
            return
        shape = self.scores.shape
        windows = np.arange(low.size)
        window_ids = np.append(
            np.repeat(windows, shape[2]), anchor[accepted] * shape[1] + window
        )
        scores = np.append(self.scores, score[accepted])
        ids = np.append(self.ids, candidate_id[accepted])
        order = np.lexsort((ids, ~scores, window_ids))
        top_indices = order[
            np.searchsorted(window_ids[order], windows)[:, None] + np.arange(shape[2])
        ].reshape(shape)
        self.scores, self.ids = scores[top_indices], ids[top_indices]


def _pack_blocks(df: DataFrame, n_blocks: int, dimensions: int) -> DataFrame:
    """Serialize ``df`` into ``n_blocks`` label-sorted blocks, downcasting components to the smallest type that fits."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("label")
        points = as_matrix(table["vector"], dimensions)
        downcast = points.astype(np.min_scalar_type(-np.abs(points).max() - 1)).ravel()
        metadata = (
            table.drop_columns(["vector", "block"]).combine_chunks().to_batches()[0]
        )
        packed = metadata.append_column(
            "points", pa.FixedSizeListArray.from_arrays(downcast, dimensions)
        )
        return pa.table(
            {"block": table["block"][:1], "rows": [serialize_batch(packed)]}
        )

    bucketed = df.withColumn("block", hash_bucket(n_blocks, "vec_id"))
    return bucketed.groupBy("block").applyInArrow(pack, "block long, rows binary")


def _unpack_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = block["points"].flatten().to_numpy().reshape(len(block), -1)
    return block["vec_id"].to_numpy(), block["label"].to_numpy(), points


def _select_top_k(
    anchors: pa.RecordBatch, rows: pa.RecordBatch, same_label: bool, k: int
) -> Iterator[pa.RecordBatch]:
    (anchor_ids, anchor_labels, anchor_points), (ids, labels, points) = _unpack_block(
        anchors
    ), _unpack_block(rows)
    n_windows = anchors["low"].value_lengths().to_numpy().max()
    low = as_matrix(anchors["low"], n_windows, GREATEST)
    high = as_matrix(anchors["high"], n_windows, LEAST)
    primes = select_primes(anchor_points, points)
    residues = to_residues(points, primes)
    for anchor_start in range(0, len(anchors), _STRIP_ANCHORS):
        strip = slice(anchor_start, anchor_start + _STRIP_ANCHORS)
        query_residues = to_residues(anchor_points[strip], primes)
        query_labels = anchor_labels[strip, None]
        begin = np.searchsorted(labels, query_labels.min()) if same_label else 0
        end = (
            np.searchsorted(labels, query_labels.max(), "right")
            if same_label
            else len(labels)
        )
        top_k = WindowedTopK(low[strip], high[strip], k)
        for start in range(begin, end, _STRIP_ROWS):
            chunk = slice(start, min(start + _STRIP_ROWS, end))
            mask = ((query_labels == labels[chunk]) == same_label) & (
                anchor_ids[strip, None] != ids[chunk]
            )
            top_k.offer(
                inner_products(query_residues, residues[:, chunk], primes),
                ids[chunk],
                mask,
            )
        anchor, window, _ = hits = np.nonzero(top_k.scores != LEAST)
        key_columns = {"anchor_id": anchor_ids[strip][anchor], "window": window}
        yield pa.record_batch(
            {**key_columns, "vec_id": top_k.ids[hits], "score": top_k.scores[hits]}
        )


def _percent_of(score: str, percent: int, rounding: str) -> Column:
    return expr(
        f"CAST({rounding}(CAST({score} AS DECIMAL(19)) * {percent:d} * 0.01) AS BIGINT)"
    )


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets.

    Output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Both inputs have ``vec_id``, an integer ``label`` and an integer array ``vector``. A row's score is its exact inner
    product with the anchor; higher scores rank first, and ties go to the smaller id. An anchor's positives are the
    top ``positives`` other rows with its label. Each is paired with the top ``negatives`` rows with other labels whose
    score is within ``window_percent`` of its own (inclusive), so a positive scoring below zero gets no negatives.

    Rows with a null id, label, vector or component are dropped. Duplicate ids keep the vector that sorts first.
    Shorter and empty vectors are zero-padded. If either input is empty, so is the result. The job fails if a vector's
    squared norm overflows 64 bits. ``block_values`` is the approximate maximum number of components per block.
    """
    anchors = store_vectors(anchors, "label")
    vectors = store_vectors(vectors, "label")
    dimensions = max(anchors.dimensions, vectors.dimensions, 1)
    cores = vectors.rows.sparkSession.sparkContext.defaultParallelism
    anchor_blocks = group_count(anchors.count * dimensions, block_values)
    blocks_for_parallelism = min(
        group_count(cores, anchor_blocks), group_count(vectors.count, _STRIP_ROWS)
    )
    row_blocks = max(
        group_count(vectors.count * dimensions, block_values), blocks_for_parallelism
    )
    candidates = materialize(
        _pack_blocks(vectors.rows, row_blocks, dimensions), "blocks"
    ).selectExpr(
        f"explode(sequence(block, {anchor_blocks * row_blocks - 1}, {row_blocks})) AS tile",
        "rows",
    )

    def search_top_k(queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in zip(batch["anchors"], batch["rows"]):
                    yield from _select_top_k(
                        *(deserialize_batch(block.as_buffer()) for block in tile),
                        same_label,
                        k,
                    )

        query_tiles = _pack_blocks(queries, anchor_blocks, dimensions).selectExpr(
            f"explode(sequence(block * {row_blocks}, (block + 1) * {row_blocks} - 1)) AS tile",
            "rows AS anchors",
        )
        hits = (
            query_tiles.hint("merge")
            .join(candidates, "tile")
            .mapInArrow(
                search_tiles, "anchor_id long, window long, vec_id long, score long"
            )
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "vec_id")
        )
        return hits.withColumn("rank", rank).filter(col("rank") <= k)

    unbounded = anchors.rows.withColumns(
        {"low": array(lit(LEAST)), "high": array(lit(GREATEST))}
    )
    positive_pairs = search_top_k(unbounded, same_label=True, k=positives).selectExpr(
        "anchor_id",
        "CAST(rank - 1 AS BIGINT) AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    positive_pairs = materialize(positive_pairs, "positives")
    low, high = map(
        _percent_of, ["positive_score"] * 2, window_percent, ("ceil", "floor")
    )
    windows = positive_pairs.groupBy(col("anchor_id").alias("vec_id")).agg(
        sort_array(
            collect_list(struct("window", low.alias("low"), high.alias("high")))
        ).alias("windows")
    )
    bounded = anchors.rows.join(
        windows.select("vec_id", "windows.low", "windows.high"), "vec_id"
    )
    triplets = search_top_k(bounded, same_label=False, k=negatives).join(
        positive_pairs, ["anchor_id", "window"]
    )
    return triplets.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
