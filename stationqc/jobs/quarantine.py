"""Quarantine readings with outlier timestamps so that the rest can be regularized onto the time grid."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationqc.channels import CHANNELS, require_columns
from stationqc.operators.dedup import RECORD_ORDER
from stationqc.operators.grid import regularize
from stationqc.operators.strays import (
    KEPT,
    StrayLimits,
    classify_timestamps,
    filter_valid_records,
)
from stationqc.sources.scratch import materialize
from stationqc.sources.sinks import write_by_station, write_table

logger = logging.getLogger(__name__)


def quarantine_timestamp_outliers(
    records: DataFrame,
    output_folder: str,
    limits: StrayLimits = StrayLimits(),
    order: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Write the rejected records, with all columns and their ``status``, to ``<output_folder>/stray_times``.

    Returns the result of :func:`classify_timestamps` for all records. A rerun overwrites the table.
    """
    require_columns(records, ["station", "ts", *order], "station records")
    classified = classify_timestamps(records, limits, order)
    path = f"{output_folder}/stray_times"
    if n_outliers := write_table(
        classified.filter(col("status") != KEPT).drop("grid_start", "grid_end"), path
    ).count():
        logger.warning(
            "%d records have stray times and are left out; see %s", n_outliers, path
        )
    return classified


def write_grid_without_outliers(
    records: DataFrame,
    output_folder: str,
    limits: StrayLimits = StrayLimits(),
    order: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Run :func:`quarantine_timestamp_outliers` and write the grid of valid records to ``<output_folder>/grid``.

    The grid includes every known channel in ``records``, and is partitioned by station and sorted by time.
    """
    classified = quarantine_timestamp_outliers(records, output_folder, limits, order)
    channels = [name for name in CHANNELS if name in map(str.lower, records.columns)]
    grid = regularize(
        filter_valid_records(classified), channels, limits.step, order
    ).select("station", "ts", "observed", *channels)
    # Sorting samples its input first, so materialize to avoid computing the grid twice.
    write_by_station(materialize(grid, "grid"), f"{output_folder}/grid")
    return classified
