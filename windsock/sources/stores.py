"""Staging and warehouse table stores, each under its own root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from windsock import schemas
from windsock.schemas import TableSpec
from windsock.sources.files import Folder
from windsock.sources.scratch import new_scratch_path
from windsock.sources.tables import AppendTable, Table, UpsertTable


class Store:
    """A root directory with one subdirectory per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path

    def append_table(self, spec: TableSpec, name: str | None = None) -> AppendTable:
        """Open an append-only table under this root."""
        return AppendTable(self.spark, f"{self.root}/{name or spec.name}", spec)

    def upsert_table(self, spec: TableSpec) -> UpsertTable:
        """Open an upsert table under this root."""
        return UpsertTable(self.spark, f"{self.root}/{spec.name}", spec)


class Staging(Store):
    """Staging tables for ingested feed data and quarantined records."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.weather_raw = self.append_table(schemas.WEATHER_RAW)
        self.flight_raw = self.upsert_table(schemas.FLIGHT_RAW)
        self.api_usage_tracker = self.upsert_table(schemas.API_USAGE_TRACKER)
        self.weather_aggregates = self.upsert_table(schemas.WEATHER_AGGREGATES)
        self.weather_alerts = self.append_table(schemas.WEATHER_ALERTS)
        self.rejected_responses = self.append_table(schemas.REJECTED_RESPONSES)
        self.rejected_entries = self.append_table(schemas.REJECTED_ENTRIES)

    def rejected_messages(self, feed: str) -> AppendTable:
        """Open the quarantine table for a feed. Its directory can be replayed as a topic."""
        return self.append_table(schemas.REJECTED_MESSAGES, f"rejected_{feed}_messages")

    def published_tables(self) -> list[Table]:
        """Return the tables exposed to dashboards."""
        return [
            self.weather_raw,
            self.flight_raw,
            self.api_usage_tracker,
            self.weather_aggregates,
            self.weather_alerts,
        ]


class Warehouse(Store):
    """Star schema with three fact tables and three dimensions. Both feeds share `dim_date`."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.dim_city = self.append_table(schemas.DIM_CITY)
        self.dim_date = self.append_table(schemas.DIM_DATE)
        self.dim_airport = self.append_table(schemas.DIM_AIRPORT)
        self.fact_weather_hourly = self.upsert_table(schemas.FACT_WEATHER_HOURLY)
        self.fact_weather_daily = self.upsert_table(schemas.FACT_WEATHER_DAILY)
        self.fact_flight_daily = self.upsert_table(schemas.FACT_FLIGHT_DAILY)

    def published_tables(self) -> list[Table]:
        """Return the tables exposed to dashboards."""
        return [
            self.dim_city,
            self.dim_date,
            self.dim_airport,
            self.fact_weather_hourly,
            self.fact_weather_daily,
            self.fact_flight_daily,
        ]


class Workspace:
    """Empty tables and a checkpoint location in a new scratch directory, for a one-off job run."""

    def __init__(self, spark: SparkSession, label: str):
        self.root = new_scratch_path(spark, label)
        self.staging = Staging(spark, f"{self.root}/staging")
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")
        self.checkpoint = f"{self.root}/checkpoint"
