"""Bloom filters that separate out rows with unique keys, so only duplicate candidates need to be shuffled.

Keys are compared first, without the rest of the row. Each key of interest sets a few bits in a bounded-size bitmap that
is broadcast to every task. False positives just go through the exact path too, so a saturated filter saves no work but
does not affect results. The input is read more than once, so it must be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from stationqc.functions.text import identifier
from stationqc.operators.joins import BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS
from stationqc.sources.scratch import materialize

# 64-bit words per row. A bitmap has at most `spark.stationqc.broadcastRows` rows, or 100 million bits by default.
_BITMAP_WORDS = 8
_WORD_INDEX_SQL = f"int(shiftrightunsigned(_hash, 6) % {_BITMAP_WORDS})"
# Each key sets three bits in one word. At 15 bits per inserted key, the false positive rate is under 1%.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) & 63))"
    for shift in (0, 9, 15)
)


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_hash``, the hash of the key columns that determines a row's Bloom filter bits."""
    return df.withColumn("_hash", xxhash64(*keys))


def _bitmap(name: str) -> Column:
    words = (
        expr(f"bit_or(if({name} AND {_WORD_INDEX_SQL} = {word}, _bits, 0L))")
        for word in range(_BITMAP_WORDS)
    )
    return array(*words).alias(f"_{name}")


class KeyBloomFilters:
    """One Bloom filter per named condition, holding the matching keys of ``hashed_df``, which must have ``_hash``."""

    def __init__(
        self, hashed_df: DataFrame, keys: Sequence[str], **conditions: Column
    ) -> None:
        num_buckets = max(
            1,
            int(
                hashed_df.sparkSession.conf.get(
                    BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
                )
            ),
        )
        self._keys, self._names = keys, list(conditions)
        self._bucket = shiftrightunsigned("_hash", 21) % num_buckets
        matched = (
            hashed_df.withColumns(conditions)
            .filter(" OR ".join(conditions))
            .withColumn("_bits", expr(_BIT_MASK_SQL))
        )
        self._bitmaps = matched.groupBy(self._bucket.alias("_bucket")).agg(
            *map(_bitmap, conditions)
        )

    def store(self) -> KeyBloomFilters:
        """Materialize the bitmaps so they are not recomputed for every action."""
        self._bitmaps = materialize(self._bitmaps, "marks")
        return self

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a boolean column per condition, true for all rows with a matching key and for a few false positives."""
        bucketed = with_key_hash(df, self._keys).withColumn("_bucket", self._bucket)
        flags = (
            f"coalesce(~_{name}[{_WORD_INDEX_SQL}] & ({_BIT_MASK_SQL}) = 0, false) AS {name}"
            for name in self._names
        )
        joined = bucketed.join(broadcast(self._bitmaps), "_bucket", "left")
        return joined.selectExpr(*map(identifier, df.columns), *flags)


def build_duplicate_filter(df: DataFrame, keys: Sequence[str]) -> KeyBloomFilters:
    """Build a Bloom filter named ``_repeated`` of the keys that occur more than once in ``df``."""
    # Sorting hashes uses less memory than keeping a count per hash. The rank limit is also applied before the shuffle,
    # so each task sends at most two rows per key.
    row_number = F.row_number().over(Window.partitionBy("_hash").orderBy("_hash"))
    duplicate_hashes = (
        with_key_hash(df, keys)
        .select("_hash", row_number.alias("_copy"))
        .filter("_copy = 2")
    )
    return KeyBloomFilters(duplicate_hashes, keys, _repeated=lit(True))


def split_duplicate_candidates(
    df: DataFrame, duplicate_filter: KeyBloomFilters
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with guaranteed unique keys and possible duplicates, per :func:`build_duplicate_filter`."""
    flagged = duplicate_filter.mark(df)
    return flagged.filter("NOT _repeated").drop("_repeated"), flagged.filter(
        "_repeated"
    ).drop("_repeated")
