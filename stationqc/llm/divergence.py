"""Audit how each source's term distribution diverges from those of other sources in the same language.

Term probabilities use add-one smoothing and are scaled by 10**9, and chi-square divergence uses integer arithmetic,
so results are exact in any summation order. Most terms occur in neither source of a pair and contribute the same
amount. Each pair's sum therefore starts from a baseline with all terms absent, and is corrected only for postings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    ceil,
    col,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    size,
)

from stationqc.llm.term_index import BLOCK_BYTES, group_columns, term_frequencies
from stationqc.llm.words import RaggedArray, counts_to_offsets, concat_ranges
from stationqc.operators.joins import join_summary
from stationqc.sources.scratch import materialize, materialize_with_metrics

SCALE = 10**9

_GROUP_KEYS = ["lang", "source_key"]
_POSTINGS_PER_PAIR = 64
_LEAST_SLICE_POSTINGS = 1 << 14


def _smoothed_probability(count_col: str, tokens_col: str) -> Column:
    return expr(
        f"1 + CAST({count_col} + 1 AS DECIMAL(19)) * {SCALE} DIV greatest({tokens_col} + terms, 1)"
    )


def smoothed_probabilities(counts: np.ndarray | int, totals: np.ndarray) -> np.ndarray:
    """Compute ``1 + floor(SCALE * (count + 1) / total)``, using long division to avoid 64-bit overflow."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, totals)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def iter_pair_corrections(
    sources: RaggedArray, counts: np.ndarray, totals: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each source, the given terms' corrections to its baseline divergence from every source.

    ``sources`` lists the source indices of each term, ``counts`` the matching term counts, and ``totals`` each
    source's probability denominator. Each posting is first treated as absent from the other source. That depends
    only on its probability, so equal probabilities are grouped. Only shared terms are then corrected pairwise.
    """
    source_idx = sources.values
    term_idx = sources.owners
    n_sources = sources.counts
    probs = smoothed_probabilities(counts, totals[source_idx])
    absent_probs = smoothed_probabilities(0, totals)
    group_keys, group_sizes = np.unique(source_idx << 32 | probs, return_counts=True)
    group_sources, group_probs = np.divmod(group_keys, 1 << 32)
    group_offsets = np.searchsorted(group_sources, np.arange(len(totals) + 1))
    n_terms = np.bincount(source_idx, minlength=len(totals))
    for left, postings in enumerate(
        np.split(
            np.argsort(source_idx, kind="stable"), counts_to_offsets(n_terms)[1:-1]
        )
    ):
        baseline = _chi_square_terms(absent_probs[left], absent_probs)
        corrections = -(n_terms[left] + n_terms) * baseline
        for group in range(*group_offsets[left : left + 2]):
            corrections += group_sizes[group] * _chi_square_terms(
                group_probs[group], absent_probs
            )
        np.add.at(
            corrections,
            group_sources,
            group_sizes * _chi_square_terms(absent_probs[left], group_probs),
        )

        shared = concat_ranges(
            sources.bounds[term_idx[postings]], n_sources[term_idx[postings]]
        )
        p = np.repeat(probs[postings], n_sources[term_idx[postings]])
        q = probs[shared]
        right = source_idx[shared]
        already_counted = (
            _chi_square_terms(p, absent_probs[right])
            + _chi_square_terms(absent_probs[left], q)
            - baseline[right]
        )
        np.add.at(corrections, right, _chi_square_terms(p, q) - already_counted)
        yield corrections


def _sum_slice_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the pairwise corrections for one slice of a language's terms. Slice 0 also adds the baseline."""
    table = pa.Table.from_batches(batches)
    groups = table.filter(table["counts"].is_null()).sort_by("source_key")
    terms = table.filter(table["counts"].is_valid())
    keys = groups["source_key"].to_numpy()
    vocab_size = groups["terms"][0].as_py()
    if np.any(keys[1:] == keys[:-1]):
        raise ValueError(
            "Two sources of a language have the same 64-bit key; rename one of them"
        )
    totals = np.maximum(groups["tokens"].to_numpy() + vocab_size, 1)
    source_idx = np.searchsorted(keys, pc.list_flatten(terms["source_keys"]).to_numpy())
    sources = RaggedArray(
        source_idx, counts_to_offsets(pc.list_value_length(terms["counts"]).to_numpy())
    )
    absent_probs = smoothed_probabilities(0, totals)
    is_first_slice = table["slice"][0].as_py() == 0
    for left, sums in enumerate(
        iter_pair_corrections(
            sources, pc.list_flatten(terms["counts"]).to_numpy(), totals
        )
    ):
        if is_first_slice:
            sums += vocab_size * _chi_square_terms(absent_probs[left], absent_probs)
        right = np.flatnonzero((is_first_slice | (sums != 0)) & (keys != keys[left]))
        key_columns = {
            "lang": pa.repeat(table["lang"][0], len(right)),
            "source_key": np.full(len(right), keys[left]),
        }
        yield pa.record_batch(
            {**key_columns, "item_key": keys[right], "value": sums[right]}
        )


def _compute_pair_divergences(
    frequencies: DataFrame, groups: DataFrame, n_groups: int
) -> DataFrame:
    terms = frequencies.selectExpr(
        "lang", "pmod(xxhash64(term), slices) AS slice", "source_keys", "counts"
    )
    totals = groups.selectExpr(
        *_GROUP_KEYS, "explode(sequence(0, slices - 1)) AS slice", "tokens", "terms"
    )
    slices = terms.unionByName(totals, allowMissingColumns=True).groupBy(
        "lang", "slice"
    )
    partial_sums = slices.applyInArrow(
        _sum_slice_corrections,
        "lang string, source_key long, item_key long, value long",
    )
    sums = partial_sums.groupBy(*_GROUP_KEYS, "item_key").agg(
        F.sum("value").alias("value")
    )
    item_names = groups.selectExpr("lang", "source_key AS item_key", "source AS item")
    with_source = join_summary(
        sums,
        groups.select(*_GROUP_KEYS, "source"),
        _GROUP_KEYS,
        spread_by=["item_key"],
        at_most=n_groups,
    )
    return join_summary(
        with_source,
        item_names,
        ["lang", "item_key"],
        spread_by=["source_key"],
        at_most=n_groups,
    )


def _compute_term_contributions(
    frequencies: DataFrame, groups: DataFrame, n_groups: int
) -> DataFrame:
    postings = frequencies.selectExpr(
        "lang", "term", "lang_count", "inline(arrays_zip(source_keys, counts))"
    )
    postings = postings.withColumnsRenamed(
        {"source_keys": "source_key", "counts": "count", "term": "item"}
    )
    probabilities = join_summary(
        postings, groups, _GROUP_KEYS, spread_by=["item"], at_most=n_groups
    ).withColumns(
        {
            "p": _smoothed_probability("count", "tokens"),
            "q": _smoothed_probability("lang_count", "lang_tokens"),
        }
    )
    return probabilities.filter("p > q").withColumn(
        "value", expr("(p - q) * (p - q) DIV q")
    )


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("source", "lang").orderBy(desc("value"), "item")
    )
    return df.select(
        "lang", "source", lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    block_bytes: int = BLOCK_BYTES,
    slice_postings: int = 1 << 19,
) -> DataFrame:
    """Report vocabulary divergence per source as ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its documents. For a source or a
    whole language with N occurrences of these terms, a term's scaled probability is
    p = 1 + floor(10**9 * (count + 1) / (N + V)), and its divergence from probability q is floor((p - q)**2 / q).

    - Part ``pair`` has one item per other source in the language, with the divergence summed over all V terms.
      Sources with no terms are included, and all values are 0 if the language's vocabulary is empty.
    - Part ``term`` lists the source's ``top_terms`` most overrepresented terms relative to the language.

    Ranks start at 1 in descending value order, with ties broken by the item's UTF-8 bytes. Terms, nulls, long texts
    and duplicate rows are handled as in :func:`term_frequencies`. Empty input produces an empty report. Each task
    corrects pairs for up to about ``slice_postings`` postings at a time and holds only one source's sums in memory.
    """
    term_index = term_frequencies(docs, min_documents, block_bytes=block_bytes)
    lang_count = aggregate(
        "counts", lit(0).cast("long"), lambda total, count: total + count
    )
    frequencies = materialize(
        term_index.withColumn("lang_count", lang_count), "frequencies"
    )
    # Smaller slices increase parallelism, but each should read far more postings than it emits pairs.
    target_slice_size = greatest(
        _POSTINGS_PER_PAIR * F.max(size("counts")) ** 2, lit(_LEAST_SLICE_POSTINGS)
    )
    vocab_stats = frequencies.groupBy("lang").agg(
        F.count("*").alias("terms"),
        F.sum("lang_count").alias("lang_tokens"),
        ceil(
            F.sum(size("counts")) / least(target_slice_size, lit(slice_postings))
        ).alias("slices"),
    )
    vocab_stats, n_langs = materialize_with_metrics(vocab_stats, "vocabularies")
    postings = frequencies.select(
        "lang", inline(arrays_zip("source_keys", "counts")).alias("source_key", "count")
    )
    token_counts = postings.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias("tokens"))
    source_totals = (
        docs.select(*group_columns()).distinct().join(token_counts, _GROUP_KEYS, "left")
    )
    groups = join_summary(
        source_totals,
        vocab_stats,
        ["lang"],
        "left",
        spread_by=["source"],
        at_most=n_langs,
    )
    groups, n_groups = materialize_with_metrics(
        groups.fillna({"tokens": 0, "terms": 0, "slices": 1}), "groups"
    )

    with_stats = join_summary(
        frequencies, vocab_stats, ["lang"], spread_by=["term"], at_most=n_langs
    )
    ranked_terms = _rank_values(
        _compute_term_contributions(frequencies, groups, n_groups), "term"
    ).filter(col("rank") <= top_terms)
    return _rank_values(
        _compute_pair_divergences(with_stats, groups, n_groups), "pair"
    ).union(ranked_terms)
