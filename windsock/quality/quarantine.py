"""Find rejected messages and responses in bulk so they can be repaired or refetched."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from windsock.feeds.flights import tracked_boards
from windsock.feeds.messages import (
    STRICT_WEATHER_FIELDS,
    Field,
    decode,
    filter_rejected,
)
from windsock.feeds.responses import rejected_responses
from windsock.feeds.weather import tracked_weather_responses
from windsock.sources.tables import AppendTable


def quarantine_messages(
    messages: DataFrame, fields: Sequence[Field], table: AppendTable
) -> None:
    """Store each invalid message once, with its raw payload and first validation error."""
    table.insert_absent(filter_rejected(decode(messages, fields)))


def quarantine_responses(
    weather_responses: DataFrame,
    cities: DataFrame,
    flight_responses: DataFrame,
    airports: DataFrame,
    table: AppendTable,
) -> None:
    """Store each unusable or untracked response once, with its raw body and rejection reason."""
    rejected_weather = rejected_responses(
        tracked_weather_responses(weather_responses, cities), "weather"
    )
    rejected_flights = rejected_responses(
        tracked_boards(flight_responses, airports), "flight"
    )
    table.insert_absent(rejected_weather.unionByName(rejected_flights))


def find_strict_violations(
    messages: DataFrame, fields: Sequence[Field] = STRICT_WEATHER_FIELDS
) -> DataFrame:
    """Return each message's missing, null or wrongly typed fields as a comma-separated list."""
    invalid_fields = (when(col(field.name).isNull(), field.name) for field in fields)
    is_malformed = col("reason") == "malformed"
    violations = when(is_malformed, "payload").otherwise(
        concat_ws(",", *invalid_fields)
    )
    validated = decode(messages, fields).select(
        "msg_offset", violations.alias("violations")
    )
    return validated.selectExpr(
        "msg_offset", "violations = '' AS is_valid", "violations"
    )
