"""Jobs that export extracts and summaries for analysts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stationqc.channels import LONGWAVE_CHANNELS
from stationqc.operators.grid import slice_dates
from stationqc.plans.profiling import coverage_summaries, water_year_coverage
from stationqc.plans.readings import latest_readings
from stationqc.sources.sinks import write_by_station, write_table


def export_slice(
    records: DataFrame,
    output_folder: str,
    first_day: date,
    last_day: date,
    channels: Sequence[str] = LONGWAVE_CHANNELS,
) -> DataFrame:
    """Write unscreened readings from ``first_day`` to ``last_day``, inclusive, to ``<output_folder>/extract``."""
    readings = latest_readings(
        slice_dates(records, first_day, last_day), channels
    ).drop("seq")
    return write_by_station(readings, f"{output_folder}/extract")


def summarize_coverage(records: DataFrame, output_folder: str) -> DataFrame:
    """Write summaries by arrival month to ``<output_folder>/coverage`` and roll them up into water-year coverage."""
    return water_year_coverage(
        write_table(coverage_summaries(records), f"{output_folder}/coverage")
    )
