"""Threshold alerts on readings. The operator is stateless, so it supports batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, concat_ws, inline, lit, struct

from windsock.schemas import MEASURE_COLUMNS


@dataclass(frozen=True)
class AlertRule:
    """Rule that triggers `alert_type` when `measure` is at least, or at most, `threshold`."""

    alert_type: str
    measure: str
    comparison: Literal["at least", "at most"]
    threshold: float

    def __post_init__(self) -> None:
        if self.measure not in MEASURE_COLUMNS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {list(MEASURE_COLUMNS)}."
            )
        if self.comparison not in ("at least", "at most"):
            raise ValueError(
                f"A comparison is 'at least' or 'at most', not {self.comparison!r}."
            )

    def is_broken(self) -> Column:
        """Return whether a reading triggers the rule, or null if the measure is null."""
        value = col(self.measure)
        return (
            value >= self.threshold
            if self.comparison == "at least"
            else value <= self.threshold
        )


DEFAULT_RULES = (
    AlertRule("heat", "temperature", "at least", 40.0),
    AlertRule("frost", "temperature", "at most", 0.0),
    AlertRule("high_wind", "windspeed", "at least", 60.0),
)


def generate_alerts(
    readings_df: DataFrame, rules: Sequence[AlertRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per reading and triggered rule.

    Adds `alert_type`, `comparison`, `triggered_value`, `threshold_value` and `alert_message`.
    """
    if not rules or len({rule.alert_type for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, each with an alert type of its own.")
    # Filter on simple comparisons first so predicate pushdown can skip row groups with no alerts.
    any_triggered = lit(False)
    for rule in rules:
        any_triggered |= rule.is_broken()
    message = concat_ws(
        " ",
        "alert_type",
        lit("in"),
        concat("city", lit(":")),
        col("triggered_value").cast("string"),
        lit("is"),
        "comparison",
        col("threshold_value").cast("string"),
    )
    return (
        readings_df.filter(any_triggered)
        .select("*", inline(array(*map(_evaluate_rule, rules))))
        .filter("is_broken")
        .drop("is_broken")
        .withColumn("alert_message", message)
    )


def _evaluate_rule(rule: AlertRule) -> Column:
    return struct(
        rule.is_broken().alias("is_broken"),
        lit(rule.alert_type).alias("alert_type"),
        lit(rule.comparison).alias("comparison"),
        col(rule.measure).cast("double").alias("triggered_value"),
        lit(float(rule.threshold)).alias("threshold_value"),
    )
