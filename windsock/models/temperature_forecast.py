"""Forecast each city's mean temperature one hour ahead.

A single linear model for all cities predicts the next hourly change from the previous change and
the city's average changes at the same hour on earlier days. Daily seasonality therefore comes from
each city's own history, so the model also applies to cities not seen in training.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, lag

from windsock.functions.means import exact_mean
from windsock.functions.times import HOUR, hour_of_day, shift_timestamp, utc_hour

FEATURES = ("last_change", "usual_change", "usual_last_change")


def build_hourly_examples(readings_df: DataFrame) -> DataFrame:
    """Build one example per city and hour with temperatures for that hour and the previous two.

    `FEATURES` use earlier hours only. The windows run over hourly means, so each city's partition
    size is bounded by the time range rather than by its number of readings.
    """
    hourly_df = (
        readings_df.filter("temperature IS NOT NULL")
        .groupBy("city", utc_hour("event_timestamp").alias("hour"))
        .agg(exact_mean("temperature").alias("actual_temperature"))
    )
    city_window = Window.partitionBy("city").orderBy("hour")
    lag_1, lag_2 = (
        lag("actual_temperature", offset).over(city_window) for offset in (1, 2)
    )
    changes_df = hourly_df.withColumns(
        {
            "previous_temperature": lag_1,
            "change": col("actual_temperature") - lag_1,
            "last_change": lag_1 - lag_2,
            "unbroken": lag("hour", 2).over(city_window)
            == shift_timestamp("hour", -2 * HOUR),
        }
    )
    prior_days_window = (
        Window.partitionBy("city", hour_of_day("hour"))
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seasonal_features = {
        f"usual_{name}": coalesce(avg(name).over(prior_days_window), col("last_change"))
        for name in ("change", "last_change")
    }
    return changes_df.filter("unbroken").drop("unbroken").withColumns(seasonal_features)


def train(examples_df: DataFrame) -> dict[str, float]:
    """Fit and return the feature weights. Empty input gives all zeros (a last-value forecast)."""
    if examples_df.isEmpty():
        return dict.fromkeys(FEATURES, 0.0)
    train_df = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(
        examples_df
    )
    regression = LinearRegression(labelCol="change", solver="normal", regParam=0.001)
    # Round the weights so they are reproducible regardless of partition summation order.
    return dict(
        zip(FEATURES, regression.fit(train_df).coefficients.toArray().round(5).tolist())
    )


def forecast(examples_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Compute the `predicted_temperature` for each example."""
    change = sum(col(name) * weight for name, weight in weights.items())
    predicted = (col("previous_temperature") + change).alias("predicted_temperature")
    return examples_df.select(
        "city", "hour", "actual_temperature", "previous_temperature", predicted
    )
