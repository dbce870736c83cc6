"""Operators for applying the manually maintained tables: site rules, plausibility bounds and patches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    map_from_arrays,
    max_by,
    struct,
    transform,
    zeroifnull,
)

from stationqc.functions.masks import mask_range
from stationqc.functions.text import identifier, literal, string_array_literal
from stationqc.functions.times import TEN_MINUTES
from stationqc.operators.blocks import BLOCK_KEYS, with_slot_and_block
from stationqc.operators.columns import with_masked_count
from stationqc.operators.joins import join_summary
from stationqc.operators.spans import lookup_slots

RULE_COLUMNS = (
    "rule_id",
    "kind",
    "station",
    "channel",
    "start_ts",
    "end_ts",
    "threshold",
)
BLACKOUT = "blackout"
DESPIKE = "despike"
WARM_AIR = "warm_air"
WARM_INFRARED = "warm_infrared"

Bounds = tuple[float | None, float | None]


def _in_rule_period_sql(rule: str) -> str:
    """Return a SQL predicate for ``ts`` in the rule's ``[start_ts, end_ts)`` period; a null bound is unbounded."""
    return (
        f"coalesce({rule}.start_ts <= ts, true) AND coalesce(ts < {rule}.end_ts, true)"
    )


def with_blackout_channels(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``blacked_out``: the channels that a blackout rule covers at the row's station and time.

    A rule with a null station applies to all stations. Overlapping or duplicate rules never add rows.
    """
    blackouts = rules.filter((col("kind") == BLACKOUT) & col("channel").isNotNull())
    periods = collect_set(struct("channel", "start_ts", "end_ts"))
    station_rules = blackouts.groupBy("station").agg(periods.alias("_own"))
    global_rules = blackouts.filter("station IS NULL").agg(periods).scalar()
    candidates = join_summary(df, station_rules, how="left").withColumn(
        "_general", global_rules
    )
    active_rules = f"filter(concat(coalesce(_own, array()), _general), rule -> {_in_rule_period_sql('rule')})"
    return candidates.withColumn("blacked_out", expr(f"{active_rules}.channel")).drop(
        "_own", "_general"
    )


def unless_blacked_out(name: str) -> Column:
    """Return the channel, set to null where :func:`with_blackout_channels` lists it."""
    return expr(
        f"if(array_contains(blacked_out, {literal(name)}), NULL, {identifier(name)})"
    ).alias(name)


def apply_blackouts(
    df: DataFrame, rules: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Mask ``channels`` wherever a blackout rule covers them; ``masked`` counts the values nulled per row."""
    masked = {name: unless_blacked_out(name) for name in channels}
    return with_masked_count(with_blackout_channels(df, rules), masked).drop(
        "blacked_out"
    )


def filter_to_despike_period(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep the records within the period of their station's latest despike rule."""
    latest_period = max_by(struct("start_ts", "end_ts"), "rule_id").alias("_period")
    periods = rules.filter(col("kind") == DESPIKE).groupBy("station").agg(latest_period)
    return (
        join_summary(records, periods)
        .filter(_in_rule_period_sql("_period"))
        .drop("_period")
    )


def with_warmth_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``kind`` and ``threshold`` from the station's latest warmth rule, falling back to the latest global one.

    Rows of stations with no applicable rule are dropped.
    """
    warmth_rules = rules.filter(col("kind").isin(WARM_AIR, WARM_INFRARED))
    latest_rule = max_by(struct("kind", "threshold"), "rule_id")
    station_rules = warmth_rules.groupBy("station").agg(latest_rule.alias("_rule"))
    global_rule = warmth_rules.filter("station IS NULL").agg(latest_rule).scalar()
    joined = df.join(station_rules, "station", "left").withColumn(
        "_rule", coalesce("_rule", global_rule)
    )
    return joined.filter("_rule IS NOT NULL").select(*df.columns, "_rule.*")


def channel_bounds(dictionary: DataFrame, channels: Sequence[str]) -> dict[str, Bounds]:
    """Look up the exclusive plausibility bounds of ``channels`` in a data dictionary with one row per channel."""
    entries = dictionary.filter(col("channel").isin(*channels)).select(
        "channel", "valid_above", "valid_below"
    )
    bounds = {name: (lower, upper) for name, lower, upper in entries.collect()}
    return {name: bounds.get(name, (None, None)) for name in channels}


def mask_implausible(
    readings: DataFrame, dictionary: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Mask the values outside their channel's bounds; ``masked`` counts the values nulled per row."""
    bounds = channel_bounds(dictionary, channels)
    return with_masked_count(
        readings, {name: mask_range(name, *bounds[name]) for name in channels}
    )


def with_patches(
    df: DataFrame, patches: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Overwrite values with their latest patch, even a null one; ``patched_channels`` lists the channels, or is null.

    For a ten-minute grid, the block partitioning is preserved and only the patches are shuffled.
    """
    latest_patches = (
        patches.withColumn(
            "position",
            array_position(string_array_literal(channels), col("channel")).cast("int"),
        )
        .filter("position > 0")
        .groupBy("station", "ts", "channel", "position")
        .agg(max_by("patch_value", "patch_id").alias("value"))
    )
    patch_list = collect_list(struct("position", "value", "channel")).alias("_cells")
    if "slot" in df.columns:
        # Several patch timestamps can fall in one slot; the exact match is only known after joining to the grid.
        by_time = (
            with_slot_and_block(latest_patches, TEN_MINUTES)
            .repartition(*BLOCK_KEYS)
            .groupBy(*BLOCK_KEYS, "slot", "ts")
            .agg(patch_list)
        )
        by_slot = by_time.groupBy(*BLOCK_KEYS, "slot").agg(
            collect_list(struct("ts", "_cells")).alias("_times")
        )
        ts_match = expr("get(_times._cells, int(array_position(_times.ts, ts)) - 1)")
        joined = (
            lookup_slots(df, by_slot, col("_times"), "_times")
            .withColumn("_cells", ts_match)
            .drop("_times")
        )
    else:
        joined = df.join(
            latest_patches.groupBy("station", "ts").agg(patch_list),
            ["station", "ts"],
            "left",
        )
    updates = {
        name: expr(
            f"if(map_contains_key(_patches, {position}), _patches[{position}], {identifier(name)})"
        )
        for position, name in enumerate(channels, start=1)
    }
    patched = joined.withColumn(
        "_patches", map_from_arrays("_cells.position", "_cells.value")
    ).withColumns(updates)
    # With a lambda in the projection, Spark splits the channel lookups into methods small enough for the JVM to compile.
    channel_names = transform("_cells", lambda patch: patch["channel"])
    return patched.withColumn("patched_channels", channel_names).drop(
        "_cells", "_patches"
    )


def apply_patches(
    df: DataFrame, patches: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Like :func:`with_patches`, but ``patched`` counts the replaced values per row."""
    patched_count = zeroifnull(array_size("patched_channels"))
    return (
        with_patches(df, patches, channels)
        .withColumn("patched", patched_count)
        .drop("patched_channels")
    )
