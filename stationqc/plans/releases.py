"""Diffs between two releases of the hourly product, for consumers of the earlier release."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, pmod, struct, when

from stationqc.channels import DIRECTION_CHANNELS, require_columns, select_channels
from stationqc.functions.times import timestamp_literal
from stationqc.operators.columns import melt
from stationqc.operators.joins import join_summary
from stationqc.plans.hourly import (
    PRODUCT_COLUMNS,
    PRODUCT_INPUTS,
    ProductOptions,
    hourly_products_by_group,
)
from stationqc.sources.scratch import materialize

REVISION_TOLERANCE = 1e-6


def release_changes(
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str] = PRODUCT_COLUMNS,
    tolerance: float = REVISION_TOLERANCE,
) -> DataFrame:
    """Return ``station``, ``ts``, ``channel``, ``change``, ``old_value`` and ``new_value`` for each changed value.

    A value is ``filled`` if only the old one is null, ``withdrawn`` if only the new one is, and ``revised`` if the two
    differ by more than ``tolerance`` (using the shortest angular distance for directions). Hours missing from
    ``new`` are treated as all null, and hours present only in ``new`` are ignored.
    """
    keys = ["station", "ts"]
    require_columns(old, [*keys, *columns], "old release")
    require_columns(new, [*keys, *columns], "new release")
    before, after = (
        df.select(*keys, struct(*columns).alias(name))
        for df, name in ((old, "old"), (new, "new"))
    )
    changed_hours = before.join(after, keys, "left").filter("NOT old <=> new")
    pairs = {
        name: struct(
            col("old")[name].alias("old_value"), col("new")[name].alias("new_value")
        )
        for name in columns
    }
    melted = melt(changed_hours.withColumns(pairs), keys, columns, "pair").select(
        *keys, "channel", "pair.*"
    )

    old_value = col("old_value")
    new_value = col("new_value")
    angular_distance = F.abs(pmod(new_value - old_value + 180, lit(360)) - 180)
    distance = when(
        col("channel").isin(*DIRECTION_CHANNELS), angular_distance
    ).otherwise(F.abs(new_value - old_value))
    change = (
        when(old_value.isNull() & new_value.isNotNull(), "filled")
        .when(old_value.isNotNull() & new_value.isNull(), "withdrawn")
        .when(distance > tolerance, "revised")
    )
    return melted.select(
        *keys, "channel", change.alias("change"), old_value, new_value
    ).filter("change IS NOT NULL")


def changes_since(
    records: DataFrame,
    rules: DataFrame,
    since: datetime,
    options: ProductOptions = ProductOptions(),
) -> DataFrame:
    """Compute :func:`release_changes` from the product of rows received before ``since`` to that of all rows.

    Only stations with rows on both sides of the cutoff can change, so all others are skipped.
    """
    records = select_channels(
        records, PRODUCT_INPUTS, keep=[*options.order, "received_at"]
    )
    is_before_cutoff = col("received_at") < timestamp_literal(since)
    station_flags = records.groupBy("station").agg(
        (bool_or(is_before_cutoff) & bool_or(~is_before_cutoff)).alias("revisable")
    )
    revisable = join_summary(
        records,
        station_flags.filter("revisable"),
        how="left_semi",
        spread_by=options.order,
    )
    releases = when(is_before_cutoff, lit(["old", "new"])).otherwise(lit(["new"]))
    products = hourly_products_by_group(
        revisable.withColumn("release", explode(releases)), "release", rules, options
    )
    products = materialize(products, "releases")
    return release_changes(
        products.filter("release = 'old'"), products.filter("release = 'new'")
    )
