"""Sample, filter and deduplicate rows by id, avoiding shuffles of document text where possible."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    crc32,
    greatest,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from stationqc.operators.joins import (
    BROADCAST_ROWS_SETTING,
    DEFAULT_BROADCAST_ROWS,
    join_summary,
)
from stationqc.sources.scratch import materialize_with_metrics


def held_out(num_folds: int, fold: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of ``doc_id`` as a string so any tool can reproduce it."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def group_count(size: int | None, group_size: int) -> int:
    """Return the number of groups needed to hold ``size`` items, with a minimum of one."""
    return max(1, math.ceil((size or 0) / group_size))


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash ``keys`` uniformly and deterministically into one of ``num_buckets`` buckets."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def sample_by_key(
    df: DataFrame, key: str, limit: int, by: str | None = None
) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct values of ``key`` per ``by`` stratum and return their rows.

    Adds ``weight``, the number of keys each sampled key represents. The keys with the smallest hashes are
    selected. Only keys are shuffled to find the hash cutoff, and only about ``2 * limit`` are collected per stratum.
    """
    hashed = df.withColumns(
        {"_stratum": col(by) if by else lit(0), "_draw": xxhash64(key, lit("sample"))}
    )
    key_hashes = hashed.select("_stratum", "_draw").distinct()
    stratum_sizes = key_hashes.groupBy("_stratum").agg(F.count("*").alias("size"))
    candidates = join_summary(
        key_hashes, stratum_sizes, ["_stratum"], spread_by=["_draw"]
    ).filter(col("_draw") / 2.0**64 + 0.5 <= (2 * limit + 64) / col("size"))
    cutoffs = candidates.groupBy("_stratum").agg(
        array_max(F.slice(sort_array(collect_list("_draw")), 1, limit)).alias(
            "_cutoff"
        ),
        greatest(F.max("size") / limit, lit(1.0)).alias("weight"),
    )
    sampled = join_summary(hashed, cutoffs, ["_stratum"], spread_by=["_draw"]).filter(
        "_draw <= _cutoff"
    )
    return sampled.select(*df.columns, "weight")


def prefilter_by_doc_id(docs: DataFrame, include_ids: DataFrame) -> DataFrame:
    """Apply a best-effort ``doc_id`` filter to ``docs`` to reduce work before an exact join.

    Rows matching ``include_ids`` are always kept. Other rows are dropped only if ``include_ids`` is small enough
    to broadcast, so document text is never shuffled.
    """
    ids, count = materialize_with_metrics(include_ids.select("doc_id"), "wanted")
    if count > int(
        docs.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        return docs
    return docs.join(broadcast(ids), "doc_id", "left_semi")


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id``, broadcasting ``exclusions`` if it is small enough.

    The join is null-safe. ``extra_keys`` adds join keys, each mapping a column of ``exclusions`` to an
    expression over ``docs``.
    """
    join_keys = {"doc_id": col("doc_id"), **extra_keys}
    excluded_keys, count = materialize_with_metrics(
        exclusions.select(*join_keys), "unwanted"
    )
    if count <= int(
        docs.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        excluded_keys = broadcast(excluded_keys)
    keyed_docs = docs.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in join_keys.items())
    )
    join_conditions = [
        col(f"kept.{name}").eqNullSafe(col(f"gone.{name}")) for name in join_keys
    ]
    return (
        keyed_docs.alias("kept")
        .join(excluded_keys.alias("gone"), join_conditions, "left_anti")
        .select("row.*")
    )


def deduplicate_by_doc_id(docs: DataFrame, sort_key: Column) -> DataFrame:
    """Keep the row with the smallest ``sort_key`` for each ``doc_id``. All rows with a null id are kept.

    Ties are broken deterministically by a hash of the full row. Uniqueness is checked on ``doc_id`` alone,
    so no text is shuffled when there are no duplicates.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    keyed_docs = docs_with_id.select(
        "doc_id", struct("*").alias("row"), sort_key.alias("preference")
    )
    order = struct("preference", xxhash64(to_json("row")))
    deduplicated = keyed_docs.groupBy("doc_id").agg(min_by("row", order).alias("row"))
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))
