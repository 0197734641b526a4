"""Schemas for all inputs and stored tables. Schemas are always declared, never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark SQL DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Schema, keys and partitioning of a stored table.

    `key` is the unique business key, if any. `serial` names a surrogate key column assigned on
    insert. `defaults` holds SQL expressions for columns missing from a load. `internal` lists
    metadata columns that are hidden from dashboards.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    serial: str | None = None
    partition_by: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    internal: tuple[str, ...] = ()

    @property
    def public_columns(self) -> Columns:
        """All columns except those in `internal`."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in self.internal
        }

    @property
    def id_column(self) -> str:
        """The surrogate key column, which comes first in every staging and warehouse table."""
        return next(iter(self.columns))


MEASURE_COLUMNS = {
    "temperature": "double",
    "windspeed": "double",
    "winddirection": "double",
    "weathercode": "int",
}
CITY_COLUMNS = {"city": "string", "latitude": "double", "longitude": "double"}
READING_COLUMNS = {**CITY_COLUMNS, **MEASURE_COLUMNS, "event_timestamp": "timestamp"}
FLIGHT_COLUMNS = {
    "flight_number": "string",
    "airline": "string",
    "origin_iata": "string",
    "destination_iata": "string",
    "scheduled_departure": "timestamp",
    "scheduled_arrival": "timestamp",
    "status": "string",
    "queried_airport": "string",
    "fetched_at": "timestamp",
}
USAGE_COLUMNS = {
    "provider": "string",
    "endpoint": "string",
    "usage_date": "date",
    "request_count": "bigint",
    "unit_count": "bigint",
}
WINDOW_COLUMNS = {
    "city": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "avg_temperature": "double",
    "max_windspeed": "double",
    "dominant_weathercode": "int",
}
WINDOW_KEY = ("city", "window_start", "window_end")
ALERT_COLUMNS = {
    "reading_id": "bigint",
    "city": "string",
    "alert_type": "string",
    "alert_message": "string",
    "triggered_value": "double",
    "threshold_value": "double",
    "event_timestamp": "timestamp",
}
HOURLY_MEASURE_COLUMNS = {
    "avg_temperature": "double",
    "avg_windspeed": "double",
    "max_windspeed": "double",
    "dominant_weathercode": "int",
    "reading_count": "bigint",
}
DAILY_MEASURE_COLUMNS = {
    "min_temperature": "double",
    "max_temperature": "double",
    "avg_temperature": "double",
    "avg_windspeed": "double",
}
MESSAGE_COLUMNS = {"msg_offset": "bigint", "sent_at": "timestamp", "payload": "binary"}
RESPONSE_ENTRY_COLUMNS = {"response_id": "bigint", "entry_index": "int"}


def _response_columns(location_column: str) -> Columns:
    return {
        "response_id": "bigint",
        "provider": "string",
        "endpoint": "string",
        location_column: "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    }


INPUT_SCHEMAS: Mapping[str, Columns] = {
    "weather_responses": _response_columns("city"),
    "flight_responses": _response_columns("queried_airport"),
    "weather_messages": MESSAGE_COLUMNS,
    "flight_messages": MESSAGE_COLUMNS,
    "weather_raw": {"id": "bigint", **READING_COLUMNS, "inserted_at": "timestamp"},
    "flight_raw": {"id": "bigint", **FLIGHT_COLUMNS, "inserted_at": "timestamp"},
    "api_usage_tracker": {"id": "bigint", **USAGE_COLUMNS, "updated_at": "timestamp"},
    "tracked_cities": CITY_COLUMNS,
    "tracked_airports": {"iata_code": "string", "city": "string"},
    "tracked_routes": {"origin_iata": "string", "destination_iata": "string"},
}

_INSERTED_AT_DEFAULT = {"inserted_at": "current_timestamp()"}
_ARRIVAL_TYPE = "struct<position: bigint, entry: int>"

WEATHER_RAW = TableSpec(
    "weather_raw",
    {
        **INPUT_SCHEMAS["weather_raw"],
        "msg_offset": "bigint",
        **RESPONSE_ENTRY_COLUMNS,
        "event_date": "date",
    },
    key=("id",),
    serial="id",
    partition_by="event_date",
    defaults=_INSERTED_AT_DEFAULT,
    internal=("msg_offset", *RESPONSE_ENTRY_COLUMNS),
)
FLIGHT_RAW = TableSpec(
    "flight_raw",
    {
        **INPUT_SCHEMAS["flight_raw"],
        "dedup_key": "string",
        "seen_in": "string",
        "first_seen": _ARRIVAL_TYPE,
        "last_seen": _ARRIVAL_TYPE,
        "event_date": "date",
    },
    key=("dedup_key",),
    serial="id",
    partition_by="event_date",
    defaults=_INSERTED_AT_DEFAULT,
    internal=("seen_in", "first_seen", "last_seen"),
)
API_USAGE_TRACKER = TableSpec(
    "api_usage_tracker",
    INPUT_SCHEMAS["api_usage_tracker"],
    key=("provider", "endpoint", "usage_date"),
    serial="id",
    defaults={
        "request_count": "0",
        "unit_count": "0",
        "updated_at": "current_timestamp()",
    },
)
WEATHER_AGGREGATES = TableSpec(
    "weather_aggregates",
    {
        "id": "bigint",
        **WINDOW_COLUMNS,
        "inserted_at": "timestamp",
        "event_date": "date",
    },
    key=WINDOW_KEY,
    serial="id",
    partition_by="event_date",
    defaults=_INSERTED_AT_DEFAULT,
)
WEATHER_ALERTS = TableSpec(
    "weather_alerts",
    {"id": "bigint", **ALERT_COLUMNS, "inserted_at": "timestamp", "event_date": "date"},
    key=("reading_id", "alert_type"),
    serial="id",
    partition_by="event_date",
    defaults=_INSERTED_AT_DEFAULT,
)

REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    {
        **MESSAGE_COLUMNS,
        "reason": "string",
        "field_name": "string",
        "inserted_at": "timestamp",
    },
    key=("msg_offset",),
    defaults=_INSERTED_AT_DEFAULT,
)
REJECTED_RESPONSES = TableSpec(
    "rejected_responses",
    {
        "feed": "string",
        **_response_columns("place"),
        "reason": "string",
        "inserted_at": "timestamp",
    },
    key=("feed", "response_id"),
    defaults=_INSERTED_AT_DEFAULT,
)
REJECTED_ENTRIES = TableSpec(
    "rejected_entries",
    {
        "feed": "string",
        **RESPONSE_ENTRY_COLUMNS,
        "payload": "binary",
        "reason": "string",
        "field_name": "string",
        "inserted_at": "timestamp",
    },
    key=("feed", *RESPONSE_ENTRY_COLUMNS),
    defaults=_INSERTED_AT_DEFAULT,
)

DIM_CITY = TableSpec(
    "dim_city",
    {
        "city_id": "bigint",
        "city_name": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("city_name",),
    serial="city_id",
)
DIM_AIRPORT = TableSpec(
    "dim_airport",
    {"airport_id": "bigint", "iata_code": "string"},
    key=("iata_code",),
    serial="airport_id",
)
DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "is_weekend": "boolean",
    },
    key=("full_date",),
    serial="date_id",
)
FACT_WEATHER_HOURLY = TableSpec(
    "fact_weather_hourly",
    {
        "fact_id": "bigint",
        "city_id": "bigint",
        "date_id": "bigint",
        "hour": "int",
        **HOURLY_MEASURE_COLUMNS,
    },
    key=("city_id", "date_id", "hour"),
    serial="fact_id",
    partition_by="date_id",
)
FACT_WEATHER_DAILY = TableSpec(
    "fact_weather_daily",
    {
        "fact_id": "bigint",
        "city_id": "bigint",
        "date_id": "bigint",
        **DAILY_MEASURE_COLUMNS,
    },
    key=("city_id", "date_id"),
    serial="fact_id",
    partition_by="date_id",
)
FACT_FLIGHT_DAILY = TableSpec(
    "fact_flight_daily",
    {
        "fact_id": "bigint",
        "origin_airport_id": "bigint",
        "destination_airport_id": "bigint",
        "date_id": "bigint",
        "airline": "string",
        "scheduled_flights": "bigint",
        "cancelled_flights": "bigint",
    },
    key=("origin_airport_id", "destination_airport_id", "date_id", "airline"),
    serial="fact_id",
    partition_by="date_id",
    defaults={"airline": "''", "scheduled_flights": "0", "cancelled_flights": "0"},
)
