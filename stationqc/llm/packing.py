"""Pack documents into training sequences using best-fit bin packing with source and cluster constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). Pieces are hash-partitioned into shards by id, so a large source or cluster is spread across all shards, and
each shard is packed independently. Only lengths and hashes are shuffled, never text.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationqc.llm.selection import group_count, hash_bucket
from stationqc.sources.scratch import materialize

MAX_PER_SOURCE = 3
PLACEMENT_COLUMNS = (
    "doc_id",
    "token_start",
    "n_tokens",
    "sequence_id",
    "sequence_start",
)


@dataclass
class _Bin:
    """A partially packed sequence, with bitmasks of the sources and clusters that have reached their limit."""

    sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin id, offset) for each (length, source, cluster) piece. A source or cluster of -1 is unconstrained.

    Open bins are sorted by remaining capacity. The search scans forward from the first bin with enough space, so
    the first compatible bin is the tightest fit. If none is compatible, a new bin is opened.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length, source, cluster in pieces:
        source_bit, cluster_bit = (
            1 << code if code >= 0 else 0 for code in (source, cluster)
        )
        for index in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            target_bin = bins[open_bins[index][1]]
            if not (
                target_bin.sources & source_bit or target_bin.clusters & cluster_bit
            ):
                remaining, bin_id = open_bins.pop(index)
                break
        else:
            remaining = capacity
            bin_id = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.clusters |= cluster_bit
        target_bin.pieces_by_source[source] += 1
        if target_bin.pieces_by_source[source] == max_per_source:
            target_bin.sources |= source_bit
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
        yield bin_id, capacity - remaining


def _pack_shard(
    pieces: pd.DataFrame, capacity: int, max_per_source: int
) -> pd.DataFrame:
    """Pack a shard by best-fit decreasing, seeded with the largest set of pieces that need separate sequences.

    If packed last, the short pieces in that set would each open a sequence with nothing left to fill it. The largest
    source, the largest cluster and all pieces that share a cluster are each tried as the seed, and the plan with the
    fewest sequences is kept.
    """
    pieces = pieces.sort_values(
        ["n_tokens", "doc_id", "token_start"],
        ascending=[False, True, True],
        ignore_index=True,
    )
    pieces = pieces.assign(
        **{name: pd.factorize(pieces[name])[0] for name in ("source", "cluster")}
    )

    def get_largest_group(name: str) -> pd.Index:
        return pieces.index[
            pieces[name].isin(pieces[name][pieces[name] >= 0].mode()[:1])
        ]

    def pack_with_seed(seed_index: pd.Index) -> pd.DataFrame:
        ordered = pieces.loc[seed_index.append(pieces.index.difference(seed_index))]
        records = ordered[["n_tokens", "source", "cluster"]].to_numpy().tolist()
        bin_ids, offsets = zip(*pack_best_fit(records, capacity, max_per_source))
        return ordered.assign(
            sequence_id=ordered["shard"] * 2**32 + bin_ids, sequence_start=offsets
        )

    seeds = sorted(
        [get_largest_group("source")[::max_per_source], get_largest_group("cluster")],
        key=len,
        reverse=True,
    )
    clustered = pieces.index[
        (pieces["cluster"] >= 0) & pieces.duplicated("cluster", keep=False)
    ]
    best_plan = min(
        map(pack_with_seed, [*seeds, clustered]),
        key=lambda plan: plan["sequence_id"].nunique(),
    )
    return best_plan[list(PLACEMENT_COLUMNS)]


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = MAX_PER_SOURCE,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) to exactly one sequence.

    A sequence holds at most ``capacity`` tokens, one piece per duplicate ``cluster`` and ``max_per_source``
    pieces per ``source``; nulls are unconstrained. Each output row maps ``n_tokens`` tokens at document offset
    ``token_start`` to offset ``sequence_start`` in ``sequence_id``. Sequence ids are unique but not consecutive.
    Ties go to the smaller id and the earlier sequence, so the result is deterministic.

    Rows with a null id or no tokens are dropped, and duplicate ids keep the longest row. Empty input
    produces an empty plan.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError(
            "The capacity, the limit for a source and the size of a shard must be positive"
        )
    # Encode hashes as strings, since pandas casts integer columns with nulls to float and loses precision.
    keys = (
        when(col(name).isNotNull(), F.hex(xxhash64(name))).alias(name)
        for name in ("source", "cluster")
    )
    metadata = struct(
        coalesce(col("n_tokens").cast("long"), lit(0)).alias("length"), *keys
    )
    doc_meta = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), metadata.alias("about")
    )
    deduped = materialize(
        doc_meta.groupBy("doc_id")
        .agg(F.max("about").alias("a"))
        .select("doc_id", "a.*"),
        "lengths",
    )
    pieces = (
        deduped.where("length > 0")
        .withColumn(
            "token_start", explode(sequence(lit(0), col("length") - 1, lit(capacity)))
        )
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
    )
    shard = hash_bucket(
        group_count(pieces.count(), shard_pieces), "doc_id", "token_start"
    )

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        return _pack_shard(pdf, capacity, max_per_source)

    schema = ", ".join(f"{name} long" for name in PLACEMENT_COLUMNS)
    return (
        pieces.withColumn("shard", shard)
        .drop("length")
        .groupBy("shard")
        .applyInPandas(pack, schema)
    )


def assemble_sequences(plan: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build the token ``ids`` of each sequence in ``plan``, with piece ``doc_ids`` and ``starts`` for attention masks.

    ``tokens`` has one row of ``doc_id`` and ``ids`` per document, as read from a token store.
    """
    piece = expr(
        "struct(sequence_start, doc_id, slice(ids, int(token_start) + 1, int(n_tokens)) AS ids)"
    )
    pieces = plan.select(*PLACEMENT_COLUMNS).join(
        tokens.select("doc_id", "ids"), "doc_id"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.sequence_start AS starts",
    )
