"""Helpers for comparing a Spark result with an independently computed reference, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

TABLES = (
    "station_records",
    "logger_files",
    "station_csv_files",
    "channel_patches",
    "snow_observations",
    "longwave_reviews",
    "stations",
    "site_rules",
    "channels",
)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _sorted(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, comparing floats within 1e-9 and directions modulo 360 degrees."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual_pdf = _sorted(actual)
    expected_pdf = _sorted(expected)
    for field in actual.schema:
        name = field.name
        assert actual[name].null_count == expected[name].null_count, name
        if not pa.types.is_floating(field.type):
            pd.testing.assert_series_equal(actual_pdf[name], expected_pdf[name])
            continue
        values = actual_pdf[name]
        if name.startswith(("winddir", "direction")):
            values = values - 360 * np.rint((values - expected_pdf[name]) / 360)
        np.testing.assert_allclose(
            values, expected_pdf[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
