"""Test approximate aggregates against exact results, and models against held-out data."""

from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    utc_timestamp,
    collect_multiset,
    collect_dicts,
    create_df,
    make_reading,
    collect_tuples,
)
from windsock.feeds.messages import decode_flight_observations
from windsock.models import cancellation_risk, queries, temperature_forecast
from windsock.models.climate_clusters import cluster_cities
from windsock.operators.frames import kept
from windsock.reports.queries import approx_city_percentiles
from windsock.reports.sightings import estimate_distinct_flights
from windsock.reports.weather import city_percentiles
from windsock.sources.inputs import read_input

QUANTILES = {
    "temperature_p05": 0.05,
    "temperature_p50": 0.5,
    "temperature_p95": 0.95,
    "windspeed_p95": 0.95,
}
DEPARTURE_SCHEMA = {
    "airline": "string",
    "weathercode": "int",
    "windspeed": "double",
    "status": "string",
}


def assert_ranks_are_close(estimates_df, readings_df):
    measures_pdf = readings_df.select("city", "temperature", "windspeed").toPandas()
    by_city = dict(list(measures_pdf.groupby("city")))
    for row in collect_dicts(estimates_df):
        city_pdf = by_city.pop(row["city"])
        for column, quantile in QUANTILES.items():
            measure = column.split("_")[0]
            values = city_pdf[measure].dropna().to_numpy()
            estimate = row[column]
            assert row[f"{measure}_count"] == len(values)
            if len(values) == 0:
                assert estimate is None
                continue
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01
    assert not by_city


def test_approx_percentiles_on_sample_data(spark, large_sample_dir):
    readings_df = read_input(spark, large_sample_dir, "weather_raw")
    assert_ranks_are_close(
        approx_city_percentiles(spark, large_sample_dir), readings_df
    )


def test_approx_percentiles_on_small_groups(spark):
    rng = random.Random(6)
    cities = [f"c{size}" for size in range(60) for _ in range(size)]
    rows = [make_reading(0, city, temperature=rng.random()) for city in cities]
    readings_df = create_df(spark, "weather_raw", rows).repartition(5)
    assert_ranks_are_close(city_percentiles(readings_df), readings_df)


def test_distinct_flight_estimates_are_accurate_and_ignore_duplicates(
    spark, large_sample_dir
):
    messages_df = read_input(spark, large_sample_dir, "flight_messages")
    keys_by_group = {}
    for key, airport, fetched_at in collect_tuples(
        decode_flight_observations(messages_df),
        "dedup_key",
        "queried_airport",
        "fetched_at",
    ):
        for group in (
            ("airport_day", airport, fetched_at.date()),
            ("airport", airport, None),
        ):
            keys_by_group.setdefault(group, []).append(key)
        keys_by_group.setdefault(("all", None, None), []).append(key)

    # Use a smaller sketch than the default so the sample exceeds its capacity.
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(
            estimate_distinct_flights(messages_df, sketch_bits=12)
        )
    }
    assert estimates.keys() == keys_by_group.keys()
    for group, (observation_count, estimate) in estimates.items():
        assert observation_count == len(keys_by_group[group])
        assert estimate == pytest.approx(len(set(keys_by_group[group])), rel=0.05)
    with_duplicates_df = estimate_distinct_flights(
        messages_df.union(messages_df.orderBy("payload")), sketch_bits=12
    )
    assert {
        row[:3]: (row[3] // 2, row[4]) for row in collect_tuples(with_duplicates_df)
    } == estimates


def test_cancellation_risk_meets_auc_and_calibration_thresholds(
    spark, large_sample_dir
):
    scored_pdf = queries.cancellation_risk_model(spark, large_sample_dir).toPandas()
    flights_df = read_input(spark, large_sample_dir, "flight_raw")
    holdout_df = flights_df.where(col("scheduled_departure") >= queries.TRAIN_UNTIL)
    assert sorted(scored_pdf.flight_id) == sorted(
        row[0] for row in collect_tuples(holdout_df, "id")
    )
    num_positive = scored_pdf.cancelled.sum()
    num_negative = (~scored_pdf.cancelled).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.cancelled].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert auc >= 0.66
    assert 0.85 <= scored_pdf.risk.mean() / scored_pdf.cancelled.mean() <= 1.15


def test_saved_risk_model_is_deterministic_and_scoring_ignores_status(spark, tmp_path):
    training_rows = [("Quill", 95, 70.0, "Canceled")] * 30 + [
        ("Quill", 0, 5.0, None)
    ] * 70
    scoring_rows = [
        ("Quill", 95, 70.0, None),
        ("Quill", 0, 5.0, "Canceled"),
        (None, -7, None, None),
    ]
    risks = []
    for num_partitions in (1, 7):
        path = f"{tmp_path}/model-{num_partitions}"
        cancellation_risk.train(
            create_df(spark, DEPARTURE_SCHEMA, training_rows).repartition(
                num_partitions
            ),
            path,
        )
        risks.append(
            collect_tuples(
                cancellation_risk.score(
                    create_df(spark, DEPARTURE_SCHEMA, scoring_rows), path
                ),
                "risk",
            )
        )
    stormy, clear, unknown = risks[0]
    assert risks[0] == risks[1]
    assert (0,) < clear < unknown < stormy < (1,)


def test_risk_is_one_half_without_training_data(spark, tmp_path):
    cancellation_risk.train(create_df(spark, DEPARTURE_SCHEMA, []), f"{tmp_path}/model")
    scoring_df = create_df(spark, DEPARTURE_SCHEMA, [("Quill", 3, 1.0, None)])
    assert collect_tuples(
        cancellation_risk.score(scoring_df, f"{tmp_path}/model"), "risk"
    ) == [(0.5,)]


def test_forecast_outperforms_previous_hour_baseline(spark, sample_dir):
    pdf = queries.temperature_forecast(spark, sample_dir).drop("hour").toPandas()
    abs_error = (pdf.predicted_temperature - pdf.actual_temperature).abs()
    assert len(pdf) > 1000 and np.isfinite(abs_error).all()
    assert (
        abs_error.mean()
        <= 0.6 * (pdf.previous_temperature - pdf.actual_temperature).abs().mean()
    )


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    readings_df = read_input(spark, sample_dir, "weather_raw")
    cutoff = utc_timestamp("03-09 12:00")
    shifted_temperature = col("temperature") + when(
        col("event_timestamp") >= cutoff, 5
    ).otherwise(0)

    def train_and_forecast(df):
        examples_df = temperature_forecast.build_hourly_examples(df)
        weights = temperature_forecast.train(
            examples_df.where(col("hour") < queries.TRAIN_UNTIL)
        )
        predictions_df = temperature_forecast.forecast(
            examples_df.where(col("hour") <= cutoff), weights
        )
        return collect_multiset(predictions_df, "city", "hour", "predicted_temperature")

    perturbed_df = readings_df.withColumn(
        "temperature", shifted_temperature
    ).repartition(3)
    assert train_and_forecast(readings_df) == train_and_forecast(perturbed_df)


def test_forecast_requires_both_lags_and_handles_empty_training_set(spark):
    temperature_by_hour = {0: 1.0, 1: 2.0, 2: 4.0, 3: None, 4: 5.0, 5: 6.0}
    rows = [
        make_reading(n, time=f"03-08 0{n}:30", temperature=value)
        for n, value in temperature_by_hour.items()
    ]
    examples_df = temperature_forecast.build_hourly_examples(
        create_df(spark, "weather_raw", rows)
    )
    predictions_df = temperature_forecast.forecast(
        examples_df, temperature_forecast.train(examples_df.limit(0))
    )
    assert collect_tuples(predictions_df) == [
        ("Aru", utc_timestamp("03-08 02:00"), 4.0, 2.0, 2.0)
    ]
    assert np.isfinite(list(temperature_forecast.train(examples_df).values())).all()


def test_training_examples_do_not_clip_large_temperature_changes(spark):
    rows = [
        make_reading(n, time=f"03-08 0{n}:30", temperature=35.0 * n * n)
        for n in range(3)
    ]
    examples_df = temperature_forecast.build_hourly_examples(
        create_df(spark, "weather_raw", rows)
    )
    assert collect_tuples(examples_df, "last_change", "change") == [(35.0, 105.0)]


def test_iterative_models_train_with_default_parallelism(spark, tmp_path):
    partition_counts = []

    def record_partition_count(df):
        partition_counts.append(df.select("*").rdd.getNumPartitions())
        return kept(df)

    with mock.patch.object(cancellation_risk, "kept", record_partition_count):
        cancellation_risk.train(
            create_df(spark, DEPARTURE_SCHEMA, [("Quill", 3, 1.0)]), f"{tmp_path}/model"
        )
    with mock.patch("windsock.models.climate_clusters.kept", record_partition_count):
        cluster_cities(
            create_df(
                spark, "weather_raw", [make_reading(1, temperature=1.0, windspeed=2.0)]
            )
        )
    assert partition_counts == [spark.sparkContext.defaultParallelism] * 2


def test_clusters_are_compact_and_deterministic(spark, large_sample_dir):
    clusters_df = queries.city_climate_clusters(spark, large_sample_dir)
    cities_pdf = clusters_df.toPandas()
    means = cities_pdf[["mean_temperature", "mean_windspeed"]]
    points = (means - means.mean()) / means.std(ddof=0)
    centroids = points.groupby(cities_pdf.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[cities_pdf.index, cities_pdf.cluster_id].sum()
        <= 0.35 * (points.to_numpy() ** 2).sum()
    )
    assert (distances.argmin(axis=1) == cities_pdf.cluster_id).mean() >= 0.95
    repartitioned_df = read_input(spark, large_sample_dir, "weather_raw").repartition(5)
    assert collect_multiset(cluster_cities(repartitioned_df)) == collect_multiset(
        clusters_df
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_cities_with_identical_features_share_one_cluster(spark, count):
    rows = [
        make_reading(n, f"c{n}", temperature=1.1, windspeed=2.0) for n in range(count)
    ]
    readings_df = create_df(
        spark, "weather_raw", [*rows, make_reading(9, "no wind", temperature=3.0)]
    )
    assert collect_tuples(cluster_cities(readings_df), "cluster_id") == [(0,)] * count
