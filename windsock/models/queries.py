"""Queries that train and apply each model on the tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windsock.functions.flights import is_cancelled
from windsock.models import cancellation_risk, climate_clusters
from windsock.models.temperature_forecast import forecast, build_hourly_examples, train
from windsock.reports.operations import with_departure_weather
from windsock.sources.inputs import read_input, read_inputs
from windsock.sources.scratch import materialize, new_scratch_path

# Train/test cutoff: models train on data before this timestamp and score data at or after it.
TRAIN_UNTIL = datetime(2026, 3, 7, tzinfo=timezone.utc)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on departures before `train_until` and return the risk and outcome of the rest."""
    inputs = read_inputs(
        spark, data_dir, "flight_raw", "tracked_airports", "weather_raw"
    )
    required_cols = [
        "id",
        "airline",
        "scheduled_departure",
        "status",
        "windspeed",
        "weathercode",
    ]
    departures_df = materialize(
        with_departure_weather(*inputs).select(*required_cols), "departures"
    )
    is_train = col("scheduled_departure") < train_until
    model_path = new_scratch_path(spark, "risk-model")
    cancellation_risk.train(departures_df.filter(is_train), model_path)
    scored_df = cancellation_risk.score(departures_df.filter(~is_train), model_path)
    return scored_df.select(
        col("id").alias("flight_id"), is_cancelled().alias("cancelled"), "risk"
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on hours before `train_until` and return forecasts and actuals for the rest."""
    examples_df = materialize(
        build_hourly_examples(read_input(spark, data_dir, "weather_raw")), "examples"
    )
    is_train = col("hour") < train_until
    return forecast(examples_df.filter(~is_train), train(examples_df.filter(is_train)))


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each city to one of at most five clusters by temperature and wind speed."""
    return climate_clusters.cluster_cities(read_input(spark, data_dir, "weather_raw"))
