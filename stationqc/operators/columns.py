"""Operators that apply the same transformation to multiple channels of a wide table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, posexplode
from pyspark.sql.types import StringType

from stationqc.functions.masks import count_non_null
from stationqc.functions.text import (
    finite_or_null,
    identifier,
    string_array_literal,
    to_numeric,
)


def cast_to_numeric(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Cast string or numeric ``channels`` to double; unparseable and non-finite values become null."""
    string_cols = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    return df.withColumns(
        {
            name: (
                to_numeric(name)
                if name.lower() in string_cols
                else finite_or_null(name)
            )
            for name in channels
        }
    )


def pack(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Move ``channels`` into the struct ``packed``, which sorts and windows copy as a unit rather than by field."""
    other_cols = (name for name in df.columns if name not in channels)
    return df.selectExpr(
        *map(identifier, other_cols),
        f"struct({', '.join(map(identifier, channels))}) AS packed",
    )


def unpack(df: DataFrame) -> DataFrame:
    """Flatten the struct created by :func:`pack`; a null struct yields null channels."""
    return df.select("*", "packed.*").drop("packed")


def where_after_conversion(df: DataFrame, condition: str) -> DataFrame:
    """Filter like ``df.where(condition)`` without predicate pushdown, for channels just cast to numeric.

    Spark would push a plain filter below the cast and re-parse the string for every reference to a
    channel. It leaves generators in place, so this filters with an ``explode`` that emits zero or one row.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")


def drop_missing(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``channels``."""
    return where_after_conversion(
        df, " AND ".join(f"{identifier(name)} IS NOT NULL" for name in channels)
    )


def melt(
    df: DataFrame,
    keys: Sequence[str],
    channels: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and channel, with columns ``keys``, ``channel`` and ``value_col``.

    Unlike ``DataFrame.unpivot``, this preserves the input partitioning, which avoids a downstream shuffle.
    """
    exploded = df.select(
        *keys, posexplode(array(*channels)).alias("_position", value_col)
    )
    return exploded.select(
        *keys,
        get(string_array_literal(channels), "_position").alias("channel"),
        value_col,
    )


def with_masked_count(
    df: DataFrame, masked: Mapping[str, Column], count_col: str = "masked"
) -> DataFrame:
    """Replace columns with their ``masked`` versions and add a per-row count of the values this set to null."""
    n_non_null = count_non_null(list(masked))
    return df.withColumns({**masked, count_col: n_non_null}).withColumn(
        count_col, col(count_col) - n_non_null
    )
