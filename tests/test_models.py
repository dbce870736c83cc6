"""Tests that validate fitted models against NumPy reference implementations or held-out labels."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from stationqc import queries
from stationqc.models import classifier, offsets
from stationqc.models.anomalies import SCORED_CHANNELS
from stationqc.models.clipping import sigma_clip
from stationqc.models.offsets import temperature_offsets
from stationqc.models.regimes import DAILY_FEATURES, weather_regimes
from stationqc.models.snow_cover import classify_snow_cover
from stationqc.sources.tables import read_tables
from tests.building import make_df, slot_time, tuples

DAYS_SCHEMA = "station string, day date, " + ", ".join(
    f"{name} double" for name in DAILY_FEATURES
)


def as_pandas(df):
    return df.toArrow().to_pandas()


def balanced_accuracy(scored, label_col):
    test_set = scored[scored["held_out"] & scored[label_col].notna()]
    assert test_set[label_col].value_counts().min() >= 40
    return (
        (test_set["predicted"] == test_set[label_col])
        .groupby(test_set[label_col])
        .mean()
        .mean()
    )


@pytest.mark.parametrize("values_per_task", [0, 50, 10_000])
def test_single_task_and_distributed_sigma_clip_match_numpy(spark, values_per_task):
    rng = np.random.default_rng(1)
    groups = [
        np.array([5.0]),
        np.full(7, 0.1),
        np.array([1.0] * 11 + [9.0]),
        rng.standard_t(3, 400).round(2) + 300,
    ]
    expected = []
    for key, values in enumerate(groups):
        inliers, passes = values, 0
        while (
            len(inliers) > 1
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        std = inliers.std(ddof=1) if len(inliers) > 1 else None
        expected.append(
            pytest.approx(
                (
                    key,
                    passes,
                    len(inliers),
                    len(values) - len(inliers),
                    inliers.mean(),
                    std,
                ),
                abs=1e-9,
            )
        )
    df = make_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in enumerate(groups) for x in [*values, None]],
    )
    assert (
        tuples(sigma_clip(df, ["key"], "x", values_per_task=values_per_task))
        == expected
    )


@pytest.mark.parametrize("values_per_task", [0, 10_000])
def test_sigma_clip_removes_only_values_strictly_beyond_three_sigma(
    spark, values_per_task
):
    cases = [(round(301.7 + 3.3 * n, 1), round(0.9 + 0.3 * n, 1)) for n in range(60)]
    groups = [
        [mean] * 17 + [round(mean - delta, 1), round(mean + delta, 1)]
        for mean, delta in cases
    ]
    groups.append([301.7] * 17 + [300.8, 302.600001])
    df = make_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in enumerate(groups) for x in values],
    )
    clipped = tuples(sigma_clip(df, ["key"], "x", values_per_task=values_per_task))
    assert [row[1:4] for row in clipped] == [(0, 19, 0)] * 60 + [(2, 17, 2)]


def test_offsets_raise_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(
        offsets, "_conjugate_gradient_step", lambda members, state: state
    )
    hourly_df = make_df(
        spark,
        "station string, ts timestamp_ntz, air_c double",
        [(s, slot_time(0), ord(s)) for s in "AB"],
    )
    with pytest.raises(ArithmeticError, match="site X"):
        temperature_offsets(
            hourly_df,
            make_df(spark, "station string, site string", ["AX", "BX"]),
            stations_per_task=1,
        )


@pytest.mark.parametrize("stations_per_task", [2, 12])
def test_offsets_match_full_least_squares_solution(spark, stations_per_task):
    rng = np.random.default_rng(2)
    # At site X, stations A-C and D-E form two components with no overlapping hours. F overlaps with no other station.
    spans = {
        "A": (0, 30),
        "B": (20, 50),
        "C": (45, 60),
        "D": (70, 80),
        "E": (75, 90),
        "F": (95, 99),
    }
    sites = dict.fromkeys(spans, "X") | {"G": "Y", "H": "Y", "I": None, "J": None}
    values = [
        (s, hour, rng.normal(hour + ord(s), 1))
        for s in sites
        for hour in range(*spans.get(s, (0, 9)))
    ]
    readings = pd.DataFrame(values, columns=["station", "hour", "air_c"]).assign(
        site=lambda d: d["station"].map(sites)
    )
    readings = (
        readings.dropna().groupby(["site", "hour"]).filter(lambda group: len(group) > 1)
    )
    site_hour_ids = readings.groupby(["site", "hour"]).ngroup()
    design = pd.get_dummies(readings["station"], dtype=float).assign(
        air_c=readings["air_c"]
    )
    design -= design.groupby(site_hour_ids).transform("mean")
    expected = np.linalg.lstsq(
        design.drop(columns="air_c"), design["air_c"], rcond=1e-9
    )[0]

    hourly_rows = [
        (station, slot_time(6 * hour), value) for station, hour, value in values
    ]
    hourly_df = make_df(
        spark, "station string, ts timestamp_ntz, air_c double", hourly_rows
    )
    stations_df = make_df(spark, "station string, site string", sites.items())
    actual = tuples(temperature_offsets(hourly_df, stations_df, stations_per_task))
    assert [row[:3] for row in actual] == [
        (s, sites[s], n) for s, n in readings.groupby("station").size().items()
    ]
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("network", ["sample_dir", "odd_dir"])
def test_anomaly_scores_match_direct_matrix_inversion(request, spark, network):
    data_dir = request.getfixturevalue(network)
    channels = list(SCORED_CHANNELS)
    readings = as_pandas(queries.range_checked_readings(spark, data_dir)).set_index(
        ["station", "ts"]
    )
    expected = []
    for _, values in readings[channels].dropna().sort_index().groupby("station"):
        if len(values) >= 50 and (values.nunique() > 1).all():
            z = (values - values.mean()) / values.std()
            expected.append(
                (
                    z
                    * (z.to_numpy() @ np.linalg.inv(values.corr() + 0.001 * np.eye(6)))
                ).sum(axis=1)
            )
    scored = (
        as_pandas(queries.multichannel_anomaly_scores(spark, data_dir))
        .set_index(["station", "ts"])
        .sort_index()
    )
    pd.testing.assert_series_equal(
        scored["score"], pd.concat(expected), check_names=False, rtol=1e-8
    )
    assert (
        scored["anomalous"].equals(scored["score"] > 30) and scored["anomalous"].any()
    )


def test_weather_regimes_converge_and_explain_at_least_half_the_variance(
    spark, sample_dir
):
    days = as_pandas(queries.weather_regimes(spark, sample_dir))
    features = days[list(DAILY_FEATURES)]
    standardized = (features - features.mean()) / features.std()
    centers = standardized.groupby(days["regime"]).mean()
    distances = ((standardized.to_numpy()[:, None] - centers.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centers.index) == list(range(6))
        and centers["air_c"].is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == days["regime"]).mean() >= 0.98
    assert (
        distances[days.index, days["regime"]].sum()
        <= (standardized**2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("temperatures", [[], [1.0], [1.0, 1.0, 9.0, 9.0]])
def test_weather_regimes_with_fewer_days_than_clusters(spark, temperatures):
    days = [
        ("A", date(2020, 1, 1) + timedelta(n), air_c, 50.0, 2.0, 100.0)
        for n, air_c in enumerate(temperatures)
    ]
    assert tuples(
        weather_regimes(make_df(spark, DAYS_SCHEMA, days)), "air_c", "regime"
    ) == [(t, t > 5) for t in temperatures]


def test_detects_longwave_faults_on_held_out_days(spark, sample_dir):
    scored = as_pandas(queries.longwave_fault_classifier(spark, sample_dir))
    reviews = (
        pd.read_parquet(f"{sample_dir}/longwave_reviews.parquet")
        .dropna()
        .sort_values("review_id")
    )
    readings = as_pandas(
        queries.latest_readings(spark, sample_dir)
        .dropna(subset="ldnco_avg")
        .select("station", "ts")
    )
    labeled = readings.merge(reviews.drop_duplicates(["station", "ts"], keep="last"))
    assert len(scored) == len(readings) == len(scored.merge(readings))
    assert scored["is_faulty"].count() == len(labeled) == len(labeled.merge(scored))
    assert scored["probability"].between(0, 1).all()
    assert balanced_accuracy(scored, "is_faulty") >= 0.85


def test_detects_snow_cover_on_held_out_days_without_label_leakage(
    spark, sample_dir, tmp_path
):
    records_df, observations_df = read_tables(
        spark, sample_dir, "station_records", "snow_observations"
    )
    flipped_df = observations_df.withColumn(
        "snow_present", col("snow_present") != classifier.is_held_out("observed_at")
    )
    scored, scored_flipped = (
        as_pandas(classify_snow_cover(records_df, labels_df, str(tmp_path / name)))
        .set_index("obs_id")
        .sort_index()
        for name, labels_df in {
            "given": observations_df,
            "flipped": flipped_df.repartition(3),
        }.items()
    )
    records_pdf = as_pandas(records_df.select("station", "ts"))
    observations_pdf = as_pandas(observations_df)
    records_pdf["ts"], observations_pdf["ts"] = records_pdf["ts"].dt.floor(
        "h"
    ), observations_pdf["observed_at"].dt.floor("h")
    matched_pdf = observations_pdf.merge(records_pdf)
    assert list(scored.index) == sorted(set(matched_pdf["obs_id"]))
    assert balanced_accuracy(scored, "snow_present") >= 0.85
    np.testing.assert_allclose(
        scored["probability"], scored_flipped["probability"], atol=1e-12
    )
    assert (tmp_path / "given/metadata").exists()


@pytest.mark.parametrize(("label", "probability"), [(None, 0), (False, 0), (True, 1)])
def test_classifier_handles_single_class_missing_labels_and_non_finite_features(
    spark, tmp_path, label, probability
):
    values = [*range(30), None, np.inf]
    df = make_df(
        spark,
        "x double, label boolean, held_out boolean",
        [(x, label, False) for x in values],
    )
    scored_df = classifier.train_and_score(df, ["x"], "label", str(tmp_path / "model"))
    assert set(tuples(scored_df, "probability", "predicted")) == {
        (probability, bool(probability))
    }
