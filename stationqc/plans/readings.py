"""Deduplicated numeric readings, corrections, and reports on data discarded during cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, max_by, min_by

from stationqc.channels import CHANNELS, MET_CHANNELS, select_channels
from stationqc.functions.text import string_array_literal, to_numeric
from stationqc.functions.times import (
    TEN_MINUTES,
    interval_literal,
    seconds_between,
    intervals_between,
)
from stationqc.operators.columns import (
    melt,
    pack,
    unpack,
    where_after_conversion,
    cast_to_numeric,
)
from stationqc.operators.dedup import RECORD_ORDER, TIME_KEYS, Keep, deduplicate
from stationqc.operators.grid import regularize, time_extent
from stationqc.operators.joins import join_summary
from stationqc.operators.rules import apply_patches, apply_blackouts, mask_implausible
from stationqc.operators.sifting import (
    build_duplicate_filter,
    split_duplicate_candidates,
)


def latest_readings(
    records: DataFrame,
    channels: Sequence[str] = CHANNELS,
    keep: Keep = "last",
    order: Sequence[str] = RECORD_ORDER,
    sift: bool = True,
) -> DataFrame:
    """Deduplicate to one numeric row per station and timestamp, keeping the last or first logged.

    With ``sift``, an initial pass over the keys lets unique rows skip the sort and shuffle. Disable it if
    ``records`` is expensive to compute or nondeterministic.
    """

    def deduplicate_packed(df: DataFrame) -> DataFrame:
        return unpack(deduplicate(pack(df, channels), order, keep))

    selected = select_channels(records, channels, keep=order)
    if not sift:
        return cast_to_numeric(deduplicate_packed(selected), channels)
    unique, candidates = split_duplicate_candidates(
        selected, build_duplicate_filter(selected, TIME_KEYS).store()
    )
    # Cast first: numbers take less space than strings in the sort and shuffle.
    return deduplicate_packed(cast_to_numeric(candidates, channels)).unionByName(
        cast_to_numeric(unique, channels)
    )


def ten_minute_grid(
    records: DataFrame, channels: Sequence[str] = CHANNELS, keep: Keep = "last"
) -> DataFrame:
    """Return one numeric row per station and ten-minute slot; ``observed`` is false for missing readings."""
    return regularize(records, channels, keep=keep).select(
        "station", "ts", "observed", *channels
    )


def range_checked_readings(
    records: DataFrame, dictionary: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return the latest readings with implausible values masked; ``masked`` counts them per row."""
    return mask_implausible(
        latest_readings(records, channels).drop("seq"), dictionary, channels
    )


def blacked_out_readings(
    records: DataFrame, rules: DataFrame, channels: Sequence[str] = MET_CHANNELS
) -> DataFrame:
    """Return the latest readings with blackout rules applied; ``masked`` counts the masked values per row."""
    return apply_blackouts(
        latest_readings(records, channels).drop("seq"), rules, channels
    )


def patched_grid(
    records: DataFrame, patches: DataFrame, channels: Sequence[str] = MET_CHANNELS
) -> DataFrame:
    """Build the ten-minute grid and apply manual corrections, which may also null a value or fill an empty slot."""
    return apply_patches(
        ten_minute_grid(records, channels).drop("observed"), patches, channels
    )


def duplicate_conflicts(
    records: DataFrame, channels: Sequence[str] = MET_CHANNELS
) -> DataFrame:
    """Return the values that differ between the first and last rows with the same station and timestamp."""
    records = select_channels(records, channels, keep=RECORD_ORDER)
    _, candidates = split_duplicate_candidates(
        records, build_duplicate_filter(records, TIME_KEYS)
    )
    versions = cast_to_numeric(candidates, channels).select(
        "station", "ts", "seq", array(*channels).alias("numbers")
    )
    by_timestamp = versions.groupBy(*TIME_KEYS).agg(
        count("*").alias("copies"),
        min_by("numbers", "seq").alias("earlier_value"),
        max_by("numbers", "seq").alias("later_value"),
    )
    duplicates = by_timestamp.filter("copies > 1").withColumn(
        "channel", string_array_literal(channels)
    )
    exploded = duplicates.selectExpr(
        "station",
        "ts",
        "copies",
        "inline(arrays_zip(channel, earlier_value, later_value))",
    )
    return exploded.filter("NOT earlier_value <=> later_value").select(
        "station", "ts", "channel", "copies", "earlier_value", "later_value"
    )


def profile_non_numeric_values(
    records: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Report the occurrence count, station count and time range of each non-numeric token per channel."""
    melted = melt(records, ["station", "ts"], channels, "token")
    converted = melted.filter("token IS NOT NULL").withColumn(
        "number", to_numeric("token")
    )
    non_numeric = where_after_conversion(converted, "number IS NULL")
    return non_numeric.groupBy("channel", "token").agg(
        count("*").alias("cells"),
        count_distinct("station").alias("n_stations"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def off_grid_readings(records: DataFrame) -> DataFrame:
    """Return off-grid timestamps, each with the station's preceding slot and whether that slot has a reading."""
    timestamps = records.groupBy("station", "ts").agg(F.max("seq").alias("seq"))
    slot_ts = col("first_ts") + interval_literal(TEN_MINUTES) * intervals_between(
        "first_ts", "ts", TEN_MINUTES
    )
    with_slot = join_summary(timestamps, time_extent(records)).withColumn(
        "slot_ts", slot_ts
    )
    observed = timestamps.select(
        "station", col("ts").alias("slot_ts"), col("seq").alias("slot_seq")
    )
    return (
        with_slot.filter("ts != slot_ts")
        .join(observed, ["station", "slot_ts"], "left")
        .select(
            "station",
            "ts",
            "seq",
            "slot_ts",
            seconds_between("slot_ts", "ts").alias("offset_seconds"),
            col("slot_seq").isNotNull().alias("slot_observed"),
        )
    )
