"""Resolve channels by name in files whose headers may differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, transform

from stationqc.functions.text import fold_case, string_array_literal

TIME_HEADER = "TIMESTAMP"


def channel_positions(header: Column, channels: Sequence[str]) -> Column:
    """Return the index of each channel's first case-insensitive match in ``header``, or -1 if it is missing."""

    def find_positions(names: Column) -> Column:
        return transform(
            string_array_literal(channels),
            lambda channel: (array_position(names, channel) - 1).cast("int"),
        )

    # The outer transform binds the case-folded names, so they are computed once per file rather than per channel.
    return transform(array(transform(header, fold_case)), find_positions)[0]
