"""Exact n-gram Jaccard similarity join with prefix filtering, and near-duplicate grouping built on it.

Sets are joined on the rarest tokens of their prefixes and must pass the length, positional and suffix filters
of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), before a pair is verified.

Enumerating all pairs in a large near-duplicate group is quadratic, and grouping does not need them all. Each
set is therefore first compared only with the hub (the most central set) of each of its prefix tokens, which
connects most of any group. The main join then covers every pair that is not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    shiftright,
)

from stationqc.llm.batches import rows_to_arrow
from stationqc.llm.selection import deduplicate_by_doc_id, exclude_documents
from stationqc.llm.shingle_sets import ordered_shingle_sets, prefix_lengths, text_digest
from stationqc.llm.words import concat_ranges
from stationqc.operators.graph import connected_components
from stationqc.sources.scratch import materialize

CHUNK_BYTES = 8 << 20
TILE_SETS = 1024
BITMAP_WORDS = 8
SUFFIX_DEPTH = 2


def hamming_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int = SUFFIX_DEPTH
) -> int:
    """Return a lower bound on the Hamming distance between two sorted token sets, for the suffix filter.

    Both sets are partitioned around the middle token of ``right``. Tokens on opposite sides cannot match.
    """
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    split = int(left.searchsorted(right[middle]))
    found = int(split < len(left) and left[split] == right[middle])
    distance_below = hamming_lower_bound(left[:split], right[:middle], depth - 1)
    return (
        distance_below
        + 1
        - found
        + hamming_lower_bound(left[split + found :], right[middle + 1 :], depth - 1)
    )


def _meets_threshold(
    overlap: Column | int, size_sum: Column | int, threshold: Fraction
) -> Column | bool:
    """Check whether two sets with combined size ``size_sum`` and ``overlap`` common tokens meet the threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _unpack_tokens(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.int64)


def _postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and prefix token, with its position in the set, skipping tokens unique to one text."""

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, sizes = [
                _unpack_tokens(packed) for packed in batch["shared"]
            ], batch["size"].to_numpy()
            n_unique = sizes - [len(tokens) for tokens in shared]
            counts = prefix_lengths(sizes, threshold) - n_unique
            prefixes = np.concatenate(
                [tokens[:count] for tokens, count in zip(shared, counts)]
            )
            doc_columns = {
                name: np.repeat(batch[name].to_numpy(), counts)
                for name in ("doc_id", "size")
            }
            yield pa.record_batch(
                {
                    "token": prefixes,
                    "position": concat_ranges(n_unique, counts),
                    **doc_columns,
                }
            )

    return materialize(
        sets.mapInArrow(
            explode_prefixes, "token long, position long, doc_id long, size long"
        ),
        "postings",
    )


def _passes_length_and_position_filters(threshold: Fraction) -> Column:
    """Check whether postings ``a`` and ``b`` can meet the threshold, assuming this is their first common token."""
    size_sum = col("a.size") + col("b.size")
    remaining = least(
        col("a.size") - col("a.position"), col("b.size") - col("b.position")
    )
    return _meets_threshold(
        least("a.size", "b.size"), size_sum, threshold
    ) & _meets_threshold(remaining, size_sum, threshold)


def _deduplicate_pairs(matches: DataFrame) -> DataFrame:
    pair_key = [
        least("a.doc_id", "b.doc_id").alias("first"),
        greatest("a.doc_id", "b.doc_id").alias("second"),
    ]
    return matches.groupBy(*pair_key).agg(F.min("token").alias("token"))


def _find_hub_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the hub of each prefix token: the set in which that token has the lowest position."""
    hubs = postings.groupBy("token").agg(
        expr("min(struct(position, doc_id, size)) AS hub"), expr("count(*) AS n")
    )
    # Materialize the hubs so both join sides are plain shuffles, which lets Spark split skewed partitions.
    materialized_hubs = materialize(
        hubs.filter("n > 1").select("token", "hub.*"), "hubs"
    )
    matches = (
        postings.alias("a")
        .join(materialized_hubs.alias("b"), "token")
        .filter("a.doc_id != b.doc_id")
    )
    # A pair may share an earlier token with a different hub, so verification must start from token 0.
    return _deduplicate_pairs(
        matches.filter(_passes_length_and_position_filters(threshold))
    ).withColumn("token", lit(0))


def _parity_bitmap(shared: str) -> Column:
    """Build a bitmap where each token flips one bit, so the bitmaps' Hamming distance is at most that of the sets."""

    def build_bitmaps(sets: pa.Array) -> pa.Array:
        n_bits = 64 * BITMAP_WORDS
        flip_counts = (
            np.bincount(_unpack_tokens(packed) % n_bits, minlength=n_bits)
            for packed in sets
        )
        return rows_to_arrow(
            np.array([np.packbits(counts & 1) for counts in flip_counts]).view(np.int64)
        )

    return arrow_udf(build_bitmaps, "array<bigint>")(shared)


def _find_cross_component_pairs(
    postings: DataFrame, sets: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs of sets in different components that share a prefix token and pass the filters.

    Every such pair has a set outside the token's largest component, so only those sets form the probe side. Both
    sides are salted into tiles of about :data:`TILE_SETS` sets each, which spreads a hot token over many tasks.
    """
    set_metadata = sets.select(
        "doc_id",
        expr("octet_length(shared) DIV 8 AS n_shared"),
        _parity_bitmap("shared").alias("bitmap"),
    ).join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    set_metadata = materialize(
        set_metadata.withColumn("component", coalesce("component", "doc_id")),
        "set-bitmaps",
    )
    component_counts = (
        postings.join(set_metadata, "doc_id")
        .groupBy("token", "component")
        .agg(F.count("*").alias("n"))
    )
    tile_grids = component_counts.groupBy("token").agg(
        expr("max(struct(n, component)).component AS largest"),
        expr(f"ceil((sum(n) - max(n)) / {TILE_SETS}) AS rows"),
        expr(f"ceil(sum(n) / {TILE_SETS}) AS columns"),
    )
    candidates = postings.join(
        materialize(tile_grids.filter("rows > 0"), "contested"), "token"
    ).join(set_metadata, "doc_id")
    probe_side = candidates.filter("component != largest").selectExpr(
        "*",
        "pmod(xxhash64(doc_id), rows) AS row",
        "explode(sequence(0L, columns - 1)) AS column",
    )
    index_side = candidates.selectExpr(
        "*",
        "explode(sequence(0L, rows - 1)) AS row",
        "pmod(xxhash64(doc_id), columns) AS column",
    )
    is_cross_component = expr("b.component = b.largest OR a.component < b.component")
    bitmap_distance = sum(
        expr(f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])")
        for word in range(BITMAP_WORDS)
    )
    max_overlap = shiftright(col("a.n_shared") + col("b.n_shared") - bitmap_distance, 1)
    passes_bitmap = _meets_threshold(
        max_overlap, col("a.size") + col("b.size"), threshold
    )
    matches = probe_side.alias("a").join(
        index_side.alias("b").hint("merge"), ["token", "row", "column"]
    )
    return _deduplicate_pairs(
        matches.filter(
            is_cross_component
            & _passes_length_and_position_filters(threshold)
            & passes_bitmap
        )
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``pairs`` that pass the suffix filter and the threshold, from their first common ``token`` onward."""

    def compute_jaccard(
        token: int, size_sum: int, *packed_sets: pa.Scalar
    ) -> float | None:
        left, right = (
            tokens[tokens.searchsorted(token) :]
            for tokens in map(_unpack_tokens, packed_sets)
        )
        if not _meets_threshold(
            (len(left) + len(right) - hamming_lower_bound(left, right)) // 2,
            size_sum,
            threshold,
        ):
            return None
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return (
            overlap / (size_sum - overlap)
            if _meets_threshold(overlap, size_sum, threshold)
            else None
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = map(
                compute_jaccard,
                batch["token"].to_pylist(),
                batch["sizes"].to_pylist(),
                batch["left"],
                batch["right"],
            )
            yield batch.select(["first", "second"]).append_column(
                "jaccard", pa.array(scores, pa.float64())
            ).drop_null()

    joined = pairs.join(sets.alias("a"), expr("first = a.doc_id")).join(
        sets.alias("b"), expr("second = b.doc_id")
    )
    select_exprs = [
        "first",
        "second",
        "token",
        "a.size + b.size AS sizes",
        "a.shared AS left",
        "b.shared AS right",
    ]
    return joined.selectExpr(*select_exprs).mapInArrow(
        verify_pairs, "first long, second long, jaccard double"
    )


def _validate_threshold(shingle_words: int, threshold: float) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle must have a word"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _filter_sets_with_shared_tokens(sets: DataFrame) -> DataFrame:
    return sets.filter("octet_length(shared) > 0").select("doc_id", "size", "shared")


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct texts (``first``, ``second``, ``jaccard``) and each ``doc_id``'s ``text_id``.

    ``text_id`` is the lowest id among a text's exact duplicates. Matching follows :func:`find_near_duplicate_groups`.
    Prefer that function for a corpus with large near-duplicate groups, where the number of pairs is quadratic.
    """
    exact_threshold = _validate_threshold(shingle_words, threshold)
    doc_digests, all_sets = ordered_shingle_sets(
        docs, shingle_words, exact_threshold, chunk_bytes
    )
    sets = _filter_sets_with_shared_tokens(all_sets)
    singletons = sets.selectExpr("doc_id AS node", "doc_id AS component")
    pairs = _verified(
        _find_cross_component_pairs(
            _postings(sets, exact_threshold), sets, singletons, exact_threshold
        ),
        sets,
        exact_threshold,
    )
    return pairs, doc_digests.join(
        all_sets.selectExpr("digest", "doc_id AS text_id"), "digest"
    ).drop("digest")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A document's set contains the distinct shingles
    of its full text; a text with fewer than ``shingle_words`` words is a single shingle. Two documents match if
    their Jaccard similarity is at least ``threshold``, using exact arithmetic. Null or blank texts never match,
    even if identical. Rows with a null id are dropped, and for duplicate ids the text with the lowest SHA-256 is
    used. Shingles are identified by 56-bit hashes. Each task holds about ``chunk_bytes`` of text at a time.
    Empty input produces no groups.
    """
    exact_threshold = _validate_threshold(shingle_words, threshold)
    doc_digests, all_sets = ordered_shingle_sets(
        docs, shingle_words, exact_threshold, chunk_bytes
    )
    sets = _filter_sets_with_shared_tokens(all_sets)
    postings = _postings(sets, exact_threshold)

    hub_pairs = materialize(_find_hub_pairs(postings, exact_threshold), "hub-pairs")
    components = connected_components(
        _verified(hub_pairs, sets, exact_threshold), "first", "second"
    )
    remaining_pairs = _find_cross_component_pairs(
        postings, sets, components, exact_threshold
    ).join(hub_pairs, ["first", "second"], "left_anti")
    edges = (
        _verified(remaining_pairs, sets, exact_threshold)
        .drop("jaccard")
        .union(components.select("node", "component"))
    )
    components = connected_components(edges, "first", "second")

    text_components = all_sets.selectExpr("digest", "doc_id AS node", "size").join(
        components, "node", "left"
    )
    return doc_digests.join(text_components, "digest").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, coalesce(component, node)) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Keep the row with the lowest id in each group from :func:`find_near_duplicate_groups`, preserving all columns.

    If several rows share that id, keep one whose text was compared. Rows with a null id are ungrouped and are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold, chunk_bytes)
    return exclude_documents(
        deduplicate_by_doc_id(docs, text_digest()),
        groups.filter("doc_id != component_id"),
    )
