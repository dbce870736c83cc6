"""The quality-controlled table at full time resolution, with per-value provenance flags."""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr, isnotnull, isnull

from stationqc.channels import (
    DIRECTION_CHANNELS,
    LONGWAVE_OUT,
    MET_CHANNELS,
    require_columns,
)
from stationqc.functions.text import literal
from stationqc.operators.directions import with_angles, with_components
from stationqc.operators.gaps import fill_gaps
from stationqc.operators.joins import attach_columns
from stationqc.operators.rules import (
    RULE_COLUMNS,
    unless_blacked_out,
    with_blackout_channels,
    with_patches,
)
from stationqc.plans.hourly import (
    AVERAGED_PARTS,
    ProductOptions,
    product_grid,
    product_records,
    screened_slots,
)
from stationqc.plans.snow import DEPTH_COLUMNS


def _provenance_flag(position: int, name: str) -> Column:
    """Return a channel's provenance flag, ignoring patches and blackouts."""
    missing_flag_sql = "if(despiked, 'D', 'M')" if name == LONGWAVE_OUT else "'M'"
    return expr(
        f"if(given[{position}], 'G', if({name} IS NOT NULL, 'F', {missing_flag_sql}))"
    )


def _set_flags_sql(flags_sql: str, channels_sql: str, flag: str) -> str:
    """Build SQL that sets ``flag`` in ``flags_sql`` at the position of each channel in the array ``channels_sql``."""
    position_sql = (
        f"int(array_position(array({', '.join(map(literal, MET_CHANNELS))}), channel))"
    )
    merge_sql = f"(letters, channel) -> if({position_sql} > 0, overlay(letters, '{flag}', {position_sql}), letters)"
    return f"aggregate(coalesce({channels_sql}, array()), {flags_sql}, {merge_sql})"


def _with_flags(slots: DataFrame) -> DataFrame:
    # Iterating over only patched or blacked-out channels keeps generated methods small enough to JIT-compile.
    flagged = slots.withColumn(
        "flags", concat(*starmap(_provenance_flag, enumerate(MET_CHANNELS)))
    )
    override_sql = _set_flags_sql(
        _set_flags_sql("flags", "patched_channels", "P"), "blacked_out", "B"
    )
    has_override_sql = "patched_channels IS NOT NULL OR size(blacked_out) > 0"
    return flagged.withColumn(
        "flags", expr(f"if({has_override_sql}, {override_sql}, flags)")
    )


def ten_minute_product(
    records: DataFrame,
    rules: DataFrame,
    patches: DataFrame,
    options: ProductOptions = ProductOptions(),
) -> DataFrame:
    """Despike, gap-fill, patch and black out the weather and soil channels, in that order, per station and slot.

    ``flags`` has one character per channel, in order of precedence: B blacked out, P patched, F filled,
    D removed by despiking, M missing, G as measured. The two snow depth columns bypass these steps.
    Gaps of up to ``options.max_gap`` slots are always filled.
    """
    require_columns(rules, RULE_COLUMNS, "site rules")
    records = product_records(records, options)
    weather, depths = screened_slots(
        product_grid(records, options), records, rules, options
    )
    is_despiked = isnotnull("raw_longwave") & isnull(LONGWAVE_OUT)
    screened = weather.withColumns(
        {"given": array(*map(isnotnull, MET_CHANNELS)), "despiked": is_despiked}
    )
    filled = fill_gaps(
        with_components(screened, DIRECTION_CHANNELS), AVERAGED_PARTS, options.max_gap
    )
    patched = with_patches(
        with_angles(filled, DIRECTION_CHANNELS, options.wrap), patches, MET_CHANNELS
    )
    with_blackouts = with_blackout_channels(
        attach_columns(patched, depths, DEPTH_COLUMNS), rules
    )
    return _with_flags(with_blackouts).select(
        "station", "ts", *map(unless_blacked_out, MET_CHANNELS), *DEPTH_COLUMNS, "flags"
    )
