"""Convert direction channels to and from sine and cosine components, which can be gap-filled and averaged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationqc.functions.angles import angle_to_components, components_to_angle


def component_names(directions: Sequence[str]) -> list[str]:
    """Return the sine and cosine column names for each direction channel."""
    return [f"{name}_{suffix}" for name in directions for suffix in ("sin", "cos")]


def with_components(df: DataFrame, directions: Sequence[str]) -> DataFrame:
    """Replace each direction channel, in degrees, with its sine and cosine components."""
    components = (
        component for name in directions for component in angle_to_components(name)
    )
    return df.withColumns(dict(zip(component_names(directions), components))).drop(
        *directions
    )


def with_angles(
    df: DataFrame, directions: Sequence[str], wrap: bool = False
) -> DataFrame:
    """Invert :func:`with_components`; angles lie within [-180, 180], or within [0, 360) if ``wrap``."""
    angles = {
        name: components_to_angle(*component_names([name]), wrap) for name in directions
    }
    return df.withColumns(angles).drop(*component_names(directions))
