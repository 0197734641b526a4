"""Predict a departure's cancellation probability from its airline and the weather at its origin.

`train` and `score` take the output of `reports.operations.with_departure_weather`, whose readings
are never later than the departure. The model is a logistic regression with one coefficient (effect)
per feature value. MLlib sums floats in task completion order, so its fits are not reproducible on
multiple partitions. This implementation sums decimals, so the model is independent of partitioning.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, exp, get, lit

from windsock.functions.flights import is_cancelled
from windsock.operators.frames import array_literal, kept
from windsock.sources.files import Folder

# Each feature is encoded as an index in [0, size). Unknown values get a dedicated index.
_FEATURES = {
    "airline_bucket": (
        "pmod(xxhash64(upper(trim(coalesce(airline, '')))), 4096)",
        4096,
    ),
    "condition": ("if(weathercode BETWEEN 0 AND 99, weathercode, 100)", 101),
    "wind_band": ("coalesce(width_bucket(windspeed, 0, 80, 8), 10)", 11),
}
# L2 regularisation shrinks the effects of rare values towards zero, and less so with more flights.
_PRIOR_STRENGTH = 8.0
_MAX_ITERATIONS = 25
_CONVERGENCE_TOLERANCE = 0.02


@dataclass
class _Model:
    base: float
    effects: dict[str, list[float]]

    def risk(self) -> Column:
        terms = (
            get(array_literal(values, "double"), name)
            for name, values in self.effects.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.base))))


def train(departures: DataFrame, path: str) -> None:
    """Fit the model and save it to `path`, which must be a new directory.

    Flights are counted per feature combination in one pass. Training then iterates over these
    counts, repartitioned across all cores. Their number is bounded regardless of flight volume.
    """
    spark = departures.sparkSession
    count_exprs = count("*").alias("flights"), count_if(is_cancelled()).alias(
        "cancelled"
    )
    aggregated_df = _with_features(departures).groupBy(*_FEATURES).agg(*count_exprs)
    with kept(
        aggregated_df.repartition(spark.sparkContext.defaultParallelism)
    ) as counts_df:
        num_flights, num_cancelled = (
            counts_df.agg(F.sum("flights"), F.sum("cancelled")).fillna(0).first()
        )
        # Add 0.5 to each outcome so the log-odds stay finite when there are no cancellations.
        intercept = math.log(
            (num_cancelled + 0.5) / (num_flights - num_cancelled + 0.5)
        )
        model = _Model(
            intercept, {name: [0.0] * size for name, (_, size) in _FEATURES.items()}
        )
        for _ in range(_MAX_ITERATIONS if 0 < num_cancelled < num_flights else 0):
            if (
                max(
                    [
                        _update_feature_effects(model, name, counts_df)
                        for name in _FEATURES
                    ]
                )
                < _CONVERGENCE_TOLERANCE
            ):
                break
    Folder(spark, path).create_text("model.json", json.dumps(asdict(model)))


def score(departures: DataFrame, path: str) -> DataFrame:
    """Add a `risk` probability using the model at `path`. Unseen feature values have no effect."""
    model = _Model(
        **json.loads(Folder(departures.sparkSession, path).read_text("model.json"))
    )
    risk = F.round(model.risk(), 6).alias("risk")
    return _with_features(departures).select(*departures.columns, risk)


def _update_feature_effects(model: _Model, feature: str, counts_df: DataFrame) -> float:
    """Apply a damped Newton step to each effect of `feature`. Return the largest absolute step."""
    terms = ("cancelled - flights * risk", "flights * risk * (1 - risk)")
    sum_exprs = (
        F.expr(f"double(sum(cast({term} AS decimal(28, 9))))") for term in terms
    )
    derivatives = (
        counts_df.withColumn("risk", model.risk())
        .groupBy(feature)
        .agg(*sum_exprs)
        .collect()
    )
    effects = model.effects[feature]
    steps = {
        value: math.tanh(
            (gradient - _PRIOR_STRENGTH * effects[value]) / (hessian + _PRIOR_STRENGTH)
        )
        for value, gradient, hessian in derivatives
    }
    # Centre the effects by moving their mean into the intercept, which is not regularised.
    mean_effect = math.fsum(
        effects[value] + step for value, step in steps.items()
    ) / len(steps)
    model.base += mean_effect
    for value, step in steps.items():
        effects[value] += step - mean_effect
    return max(map(abs, steps.values()))


def _with_features(departures: DataFrame) -> DataFrame:
    feature_exprs = (f"int({expr}) AS {name}" for name, (expr, _) in _FEATURES.items())
    return departures.selectExpr("*", *feature_exprs)
