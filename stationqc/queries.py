"""Entry points for every product and report, each taking a Spark session and the network's data directory.

``data_dir`` holds the tables as ``<name>.parquet``. Queries that write output use the cluster's shared scratch
folder, which lasts for the life of the application; call the underlying job to write to a permanent location.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stationqc.channels import (
    AIR,
    SNOW_DISTANCE,
    INFRARED,
    LONGWAVE_OUT,
    MET_CHANNELS,
    SNOW_CHANNELS,
)
from stationqc.jobs import extracts, ingest, product, quarantine
from stationqc.jobs.reading_store import ReadingStore
from stationqc.models import (
    anomalies,
    clipping,
    coherence,
    emission,
    longwave_faults,
    offsets,
    regimes,
    snow_cover,
    snow_seasons,
)
from stationqc.operators.grid import regularize, stored_grid, profile_timestamps
from stationqc.operators.resample import weekly_median
from stationqc.plans import (
    climate,
    completeness,
    deliveries,
    filling,
    hourly,
    longwave,
    neighbors,
    profiling,
    readings,
    releases,
    sensors,
    snow,
    snowpack,
)
from stationqc.sources import logger_files, station_csv
from stationqc.sources.hourly_csv import get_published_headers
from stationqc.sources.scratch import materialize, create_scratch_folder
from stationqc.sources.tables import read_table, read_tables

RECORDS = "station_records"
FILES = "logger_files"
CSV_FILES = "station_csv_files"
PATCHES = "channel_patches"
OBSERVATIONS = "snow_observations"
MAST_RECORDS = "longterm_records"
MAST_OBSERVATIONS = "longterm_observations"
LONGWAVE_REVIEWS = "longwave_reviews"
STATIONS = "stations"
RULES = "site_rules"
DICTIONARY = "channels"

# The first and last day of the season in which the longwave fault was first seen.
LONGWAVE_FAULT_SEASON = (date(2018, 9, 1), date(2019, 7, 1))
# Arrival-time cutoff for the rows included in the first release of the hourly product.
FIRST_RELEASE = datetime(2020, 10, 1)


# Delivered files


def decode_logger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw logger files into numbered lines with the enclosing quotes stripped."""
    return logger_files.logger_lines(read_table(spark, data_dir, FILES))


def logger_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column layouts of each station's logger files and when each was in use."""
    return deliveries.header_layouts(read_table(spark, data_dir, FILES))


def missing_channels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channels required by a job but missing from a logger file."""
    files, dictionary = read_tables(spark, data_dir, FILES, DICTIONARY)
    return deliveries.missing_channels(
        logger_files.logger_headers(files), deliveries.required_channels(dictionary)
    )


def rejected_logger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the logger lines that ingest fully or partly rejects, and return them with the reason."""
    return ingest.quarantine_lines(
        read_table(spark, data_dir, FILES), create_scratch_folder(spark, "quarantine")
    )


def refused_station_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned CSV files that cannot be loaded, with the reason and the first invalid row."""
    return station_csv.find_rejected_files(
        station_csv.parse_csv(read_table(spark, data_dir, CSV_FILES))
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order row arrivals per station."""
    return deliveries.delivery_lateness(read_table(spark, data_dir, RECORDS))


# Readings and corrections


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per station and timestamp, with the channels cast to numeric."""
    return readings.latest_readings(read_table(spark, data_dir, RECORDS))


def merge_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloaded logger files and return the current readings with each row's merge action."""
    records, files = read_tables(spark, data_dir, RECORDS, FILES)
    store = ReadingStore(spark, create_scratch_folder(spark, "readings"))
    store.upsert(records)
    return store.with_actions(store.merge_files(files), changed="replaced").drop("seq")


def ten_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated numeric ten-minute grid per station, adding rows for missing timestamps."""
    return readings.ten_minute_grid(read_table(spark, data_dir, RECORDS))


def quarantine_stray_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine outlier and off-grid timestamps, write the remaining grid and return each record's status."""
    records = read_table(spark, data_dir, RECORDS)
    classified = quarantine.write_grid_without_outliers(
        records, create_scratch_folder(spark, "strays")
    )
    return classified.select("seq", "station", "ts", "status", "grid_start", "grid_end")


def export_longwave_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five longwave channels at full time resolution for the season of the longwave fault."""
    records = read_table(spark, data_dir, RECORDS)
    return extracts.export_slice(
        records, create_scratch_folder(spark, "extract"), *LONGWAVE_FAULT_SEASON
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that differ between keep-first and keep-last deduplication."""
    return readings.duplicate_conflicts(read_table(spark, data_dir, RECORDS))


def junk_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the strings that numeric conversion turns into nulls."""
    return readings.profile_non_numeric_values(read_table(spark, data_dir, RECORDS))


def off_grid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings dropped for not aligning with the ten-minute grid."""
    return readings.off_grid_readings(read_table(spark, data_dir, RECORDS))


def range_checked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings, masking values outside the channel dictionary's plausible bounds."""
    return readings.range_checked_readings(
        *read_tables(spark, data_dir, RECORDS, DICTIONARY)
    )


def overlay_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the manual corrections to the ten-minute grid."""
    return readings.patched_grid(*read_tables(spark, data_dir, RECORDS, PATCHES))


def apply_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings, masking the channels and periods known to be invalid."""
    return readings.blacked_out_readings(*read_tables(spark, data_dir, RECORDS, RULES))


# Gaps and completeness


def _build_met_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return regularize(read_table(spark, data_dir, RECORDS), MET_CHANNELS)


def station_time_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's time range and duplicate, missing and off-grid timestamps without reading channels."""
    return profile_timestamps(read_table(spark, data_dir, RECORDS))


def station_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate timestamps, missing timestamps and each channel's longest gap per station."""
    records = read_table(spark, data_dir, RECORDS)
    timestamp_profile = materialize(profile_timestamps(records), "census")
    return completeness.quality_report(
        regularize(records, MET_CHANNELS, census=timestamp_profile), timestamp_profile
    )


def channel_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run of missing values per station and channel, and whether it can be filled."""
    return completeness.gap_runs(_build_met_grid(spark, data_dir))


def gap_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much missing data each candidate gap limit would fill."""
    return completeness.gap_limit_sensitivity(_build_met_grid(spark, data_dir))


def isolated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's isolated values between nulls, which plots hide and step tests discard."""
    return completeness.isolated_readings(_build_met_grid(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of expected values present per station and channel, by month and overall."""
    return completeness.monthly_completeness(_build_met_grid(spark, data_dir))


def missing_channel_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels that are missing together, to distinguish logger failures from sensor failures."""
    return completeness.missing_patterns(_build_met_grid(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period in which a station logged no data."""
    return completeness.station_outages(
        regularize(read_table(spark, data_dir, RECORDS), channels=[])
    )


def concurrent_site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping outages among the stations of a site."""
    return completeness.concurrent_site_outages(
        station_outages(spark, data_dir), read_table(spark, data_dir, STATIONS)
    )


def interpolate_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of any length by linear interpolation."""
    return filling.interpolated_channels(read_table(spark, data_dir, RECORDS))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to two hours, leaving longer gaps null."""
    return filling.short_gaps_filled(read_table(spark, data_dir, RECORDS))


def fill_wind_direction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps in wind direction, handling the wraparound at north."""
    return filling.fill_direction_gaps(read_table(spark, data_dir, RECORDS))


def two_day_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth air temperature with a trailing two-day mean."""
    return filling.two_day_rolling_mean(read_table(spark, data_dir, RECORDS))


# Hourly and ten-minute products


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each station's channels by hour, without gap filling or screening."""
    return hourly.hourly_means(read_table(spark, data_dir, RECORDS))


def hourly_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly circular mean of wind direction."""
    return hourly.hourly_wind_direction(read_table(spark, data_dir, RECORDS))


def hourly_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quality-controlled hourly table of weather, soil and snow depth."""
    records, rules = read_tables(spark, data_dir, RECORDS, RULES)
    return product.build_hourly_product(
        records, rules, create_scratch_folder(spark, "hourly")
    )


def hourly_product_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly table with short gaps interpolated before aggregation."""
    records, rules = read_tables(spark, data_dir, RECORDS, RULES)
    return product.write_hourly_table(
        records,
        rules,
        create_scratch_folder(spark, "hourly"),
        hourly.ProductOptions(fill=True),
    )


def ten_minute_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quality-controlled ten-minute table, with a provenance flag per weather value."""
    tables = read_tables(spark, data_dir, RECORDS, RULES, PATCHES)
    return product.write_ten_minute_table(
        *tables, create_scratch_folder(spark, "ten-minute")
    )


def publish_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's hourly CSV file, then read it back and report its contents."""
    records, rules, dictionary = read_tables(
        spark, data_dir, RECORDS, RULES, DICTIONARY
    )
    hourly_table = materialize(hourly.hourly_product(records, rules), "product")
    return product.publish_hourly_files(
        hourly_table,
        create_scratch_folder(spark, "publish"),
        get_published_headers(dictionary),
    )


def hourly_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly values of the first release that later deliveries have revised, filled or withdrawn."""
    return releases.changes_since(
        *read_tables(spark, data_dir, RECORDS, RULES), FIRST_RELEASE
    )


def hourly_product_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible values that remain in the hourly product and need a manual rule."""
    records, rules, dictionary = read_tables(
        spark, data_dir, RECORDS, RULES, DICTIONARY
    )
    return hourly.product_audit(hourly.hourly_product(records, rules), dictionary)


# Longwave radiation


def _build_screened_longwave(spark: SparkSession, data_dir: str) -> DataFrame:
    return longwave.screen_longwave(
        regularize(read_table(spark, data_dir, RECORDS), [LONGWAVE_OUT])
    )


def screened_longwave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the range, step and after-peak tests to each station's longwave series."""
    return _build_screened_longwave(spark, data_dir).select(
        "station", "ts", "raw_value", "status", LONGWAVE_OUT
    )


def daily_longwave_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily median and deviation of screened longwave, and each station's typical deviation."""
    return longwave.daily_longwave_stats(_build_screened_longwave(spark, data_dir))


def despike_longwave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove positive longwave spikes within each station's faulty period."""
    despiked = longwave.despike_faulty_periods(
        *read_tables(spark, data_dir, RECORDS, RULES)
    )
    return despiked.select("station", "ts", LONGWAVE_OUT, "baseline", "spread")


def iterative_longwave_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly longwave statistics after iteratively clipping outliers until none remain."""
    return clipping.clip_longwave(read_table(spark, data_dir, RECORDS))


def longwave_emission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit emitted longwave to surface temperature per station, to detect faulty infrared sensors."""
    return emission.emission_model(read_table(spark, data_dir, RECORDS))


def longwave_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each longwave reading's fault probability with a classifier trained on manual labels."""
    records, labels = read_tables(spark, data_dir, RECORDS, LONGWAVE_REVIEWS)
    return longwave_faults.classify_longwave_faults(
        records, labels, create_scratch_folder(spark, "faults") + "/model"
    )


# Snow


def _build_snow_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_grid(read_table(spark, data_dir, RECORDS), SNOW_CHANNELS)


def corrected_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the ultrasonic distance for the speed of sound at the measured air temperature."""
    corrected = snow.correct_distance(
        stored_grid(read_table(spark, data_dir, RECORDS), [AIR, SNOW_DISTANCE])
    )
    return corrected.select("station", "ts", "sonic_factor", "distance_m")


def screened_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distances and temperatures, masking slots affected by jumps, blowing snow or lost echoes."""
    screened = snow.screen_distance(_build_snow_grid(spark, data_dir))
    return screened.select("station", "ts", "status", "distance_m", AIR, INFRARED)


def weekly_distance_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly medians of screened distance, from which the ground level is chosen."""
    return weekly_median(
        snow.screen_distance(_build_snow_grid(spark, data_dir)), "distance_m"
    )


def ground_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance to bare ground per station and water year."""
    return snow.ground_level(snow.screen_distance(_build_snow_grid(spark, data_dir)))


def unfiltered_snow_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-minute snow depth, filling gaps of up to three days."""
    depths = snow.unfiltered_depth(
        snow.materialize_screened_distance(_build_snow_grid(spark, data_dir))
    )
    return depths.select("station", "ts", "raw_depth", "gap_slots", "snow_depth")


def two_week_warmth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's two-week mean air or surface temperature, with its snow-free threshold."""
    screened = snow.materialize_screened_distance(_build_snow_grid(spark, data_dir))
    return snow.two_week_mean_temperature(screened, read_table(spark, data_dir, RULES))


def snow_free_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag slots as snow-free based on season or mean temperature."""
    screened = snow.materialize_screened_distance(_build_snow_grid(spark, data_dir))
    flagged = snow.flag_snow_free(
        screened,
        snow.two_week_mean_temperature(screened, read_table(spark, data_dir, RULES)),
    )
    return flagged.select("station", "ts", "in_season", "mean_c", "warm", "no_snow")


def snow_depth_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-minute snow depth, with and without the snow-free mask."""
    return snow.snow_depth(
        _build_snow_grid(spark, data_dir), read_table(spark, data_dir, RULES)
    )


def daily_snow_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate filtered and unfiltered snow depth by day, for plotting."""
    return snowpack.daily_snow_depth(snow_depth_product(spark, data_dir))


def snow_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak depth, snow day count and longest continuous snow cover per station and water year."""
    return snowpack.season_summary(daily_snow_depth(spark, data_dir))


def snowfall_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect snowfall events as runs of consecutive days with increasing snow depth."""
    return snowpack.snowfall_events(daily_snow_depth(spark, data_dir))


def snow_depth_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare derived snow depth with field observations."""
    return snowpack.depth_validation(
        unfiltered_snow_depth(spark, data_dir),
        read_table(spark, data_dir, OBSERVATIONS),
    )


def tune_warmth_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misclassified field observations per candidate snow-free temperature threshold and flag the best."""
    return snowpack.score_warmth_thresholds(
        two_week_warmth(spark, data_dir), read_table(spark, data_dir, OBSERVATIONS)
    )


def snow_cover_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of snow at each field observation from the station's own readings."""
    records, observations = read_tables(spark, data_dir, RECORDS, OBSERVATIONS)
    return snow_cover.classify_snow_cover(
        records, observations, create_scratch_folder(spark, "cover") + "/model"
    )


def snow_season_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the start and end of each snow cover period, using radiation and temperature to exclude vegetation."""
    return snow_seasons.snow_seasons(
        snow_seasons.snow_days(*read_tables(spark, data_dir, RECORDS, OBSERVATIONS))
    )


def ground_drift_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct daily snow depth for ground-level drift caused by vegetation growth and mast subsidence."""
    snow_days = snow_seasons.snow_days(
        *read_tables(spark, data_dir, RECORDS, OBSERVATIONS)
    )
    return snow_seasons.drift_corrected_depth(snow_days)


def _build_mast_snow_days(spark: SparkSession, data_dir: str) -> DataFrame:
    records, observations = read_tables(
        spark, data_dir, MAST_RECORDS, MAST_OBSERVATIONS
    )
    return snow_seasons.snow_days(records, observations)


def longterm_snow_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the start and end of each snow cover period at masts with multi-year records."""
    return snow_seasons.snow_seasons(_build_mast_snow_days(spark, data_dir))


def longterm_ground_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct daily snow depth for vegetation growth and subsidence at masts with multi-year records."""
    return snow_seasons.drift_corrected_depth(_build_mast_snow_days(spark, data_dir))


# Sensor health


def filter_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data each distance and longwave test removes, per station and month."""
    return sensors.filter_attrition(read_table(spark, data_dir, RECORDS))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect iced or stuck sensors that report a constant value for three hours or more."""
    return sensors.stuck_runs(read_table(spark, data_dir, RECORDS))


def low_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of unrealistically low barometric pressure."""
    return sensors.low_pressure_episodes(read_table(spark, data_dir, RECORDS))


def pressure_drop_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the onset day of a permanent drop in barometer readings, as a candidate for a blackout rule."""
    return sensors.pressure_drop_onset(*read_tables(spark, data_dir, RECORDS, RULES))


def tower_level_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily differences between the sensors at the two heights of each tower."""
    return sensors.tower_level_consistency(
        *read_tables(spark, data_dir, RECORDS, DICTIONARY)
    )


def multichannel_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from each reading's temperatures, humidities and wind speeds."""
    return anomalies.anomaly_scores(*read_tables(spark, data_dir, RECORDS, DICTIONARY))


# Neighboring stations


def _build_hourly_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.hourly_air(*read_tables(spark, data_dir, RECORDS, DICTIONARY))


def neighbor_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a station's air temperature deviates from that of the others at its site."""
    return neighbors.temperature_check(
        _build_hourly_air(spark, data_dir), read_table(spark, data_dir, STATIONS)
    )


def neighbor_longwave_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare longwave with nearby stations before and after despiking."""
    return neighbors.longwave_comparison(
        *read_tables(spark, data_dir, RECORDS, RULES, STATIONS)
    )


def neighbor_regression_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hourly air temperature by regression on the best-matching station at the same site."""
    return coherence.regression_fill(
        _build_hourly_air(spark, data_dir), read_table(spark, data_dir, STATIONS)
    )


def station_temperature_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's systematic temperature offset from its site."""
    return offsets.temperature_offsets(
        _build_hourly_air(spark, data_dir), read_table(spark, data_dir, STATIONS)
    )


def coherent_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby stations with correlated temperatures."""
    records, dictionary, stations = read_tables(
        spark, data_dir, RECORDS, DICTIONARY, STATIONS
    )
    return coherence.coherent_groups(
        records, neighbors.hourly_air(records, dictionary), stations
    )


# Weather and climate


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's daily weather from the hourly product."""
    return climate.daily_summary(
        hourly.hourly_product(*read_tables(spark, data_dir, RECORDS, RULES))
    )


def daily_radiation_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net radiation and albedo."""
    return climate.radiation_budget(*read_tables(spark, data_dir, RECORDS, DICTIONARY))


def monthly_prevailing_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevailing wind direction and its steadiness per station and month."""
    return climate.prevailing_wind(*read_tables(spark, data_dir, RECORDS, DICTIONARY))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind frequency distribution by direction and speed."""
    return climate.wind_rose(*read_tables(spark, data_dir, RECORDS, DICTIONARY))


def diurnal_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean diurnal cycle for every month of the year."""
    return climate.diurnal_climatology(
        *read_tables(spark, data_dir, RECORDS, DICTIONARY)
    )


def soil_freeze_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each station's time series into periods of frozen and unfrozen topsoil."""
    return climate.soil_freeze_spells(
        *read_tables(spark, data_dir, RECORDS, DICTIONARY)
    )


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all station-days into six weather regimes."""
    return regimes.weather_regimes(
        regimes.daily_weather(*read_tables(spark, data_dir, RECORDS, DICTIONARY))
    )


# Network profiles


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per channel and month of the year, for choosing plausible bounds."""
    return profiling.channel_quantiles(read_table(spark, data_dir, RECORDS))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent values in each channel, such as error codes."""
    return profiling.frequent_values(read_table(spark, data_dir, RECORDS))


def approx_water_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the station-hours that each channel covers per water year."""
    return extracts.summarize_coverage(
        read_table(spark, data_dir, RECORDS), create_scratch_folder(spark, "coverage")
    )


def review_day_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of each station's days for manual review."""
    return profiling.sample_days(read_table(spark, data_dir, RECORDS))
