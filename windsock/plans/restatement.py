"""Restate fact tables for late-arriving messages and report the changes.

A report covers all changes since the last successful `deliver` call. If a run fails at any point,
or has no `deliver` callback, its changes are included in the next run's report.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from windsock.plans.facts import FLIGHT_DAILY_KEY, FLIGHT_MEASURES, WEATHER_HOURLY_KEY
from windsock.plans.warehouse import refresh_flights, refresh_weather, with_names
from windsock.schemas import HOURLY_MEASURE_COLUMNS
from windsock.sources.files import Folder
from windsock.sources.stores import Staging, Warehouse
from windsock.sources.tables import TableChanges, Table
from windsock.sources.topics import Topic
from windsock.streaming.consumers import ingest_flights, ingest_weather
from windsock.streaming.runner import StreamRun

DeliveryCallback = Callable[[DataFrame], None]


def restate_weather(
    topic: Topic,
    staging: Staging,
    warehouse: Warehouse,
    checkpoint: str,
    deliver: DeliveryCallback | None = None,
) -> DataFrame:
    """Stage pending readings, restate the affected dates and report the hours with new readings.

    Rounded means and modes cannot be updated incrementally, so each affected date is recomputed
    from its staged readings. Other dates are neither read nor written.
    """
    report_checkpoint = _ReportCheckpoint(warehouse.fact_weather_hourly, checkpoint)
    quarantine = staging.rejected_messages("weather")
    ingest_weather(
        topic, staging.weather_raw, quarantine, StreamRun(checkpoint)
    ).awaitTermination()
    refresh_weather(staging.weather_raw, warehouse)
    measures = [name for name in HOURLY_MEASURE_COLUMNS if name != "reading_count"]
    columns = [*WEATHER_HOURLY_KEY, "previous_count", "reading_count", *measures]
    return report_checkpoint.issue(
        warehouse, {"reading_count": "previous_count"}, columns, deliver
    )


def restate_flights(
    topic: Topic,
    staging: Staging,
    warehouse: Warehouse,
    checkpoint: str,
    deliver: DeliveryCallback | None = None,
) -> DataFrame:
    """Upsert pending flight observations, restate their dates and report the changed fact rows."""
    report_checkpoint = _ReportCheckpoint(warehouse.fact_flight_daily, checkpoint)
    quarantine = staging.rejected_messages("flight")
    ingest_flights(
        topic, staging.flight_raw, quarantine, StreamRun(checkpoint)
    ).awaitTermination()
    refresh_flights(staging.flight_raw, warehouse)
    previous_aliases = dict(
        zip(FLIGHT_MEASURES, ("previous_scheduled", "previous_cancelled"))
    )
    columns = [*FLIGHT_DAILY_KEY, *previous_aliases.values(), *FLIGHT_MEASURES]
    return report_checkpoint.issue(warehouse, previous_aliases, columns, deliver)


class _ReportCheckpoint:
    """Tracks a fact table's last reported version as a marker file name in the checkpoint."""

    def __init__(self, fact_table: Table, checkpoint: str):
        self._fact = fact_table
        self._marks = Folder(fact_table.spark, f"{checkpoint}/reported")
        if not self._marks.names():
            self._marks.create_text(str(fact_table.state().version), "")

    def issue(
        self,
        warehouse: Warehouse,
        previous_aliases: Mapping[str, str],
        columns: Sequence[str],
        deliver: DeliveryCallback | None,
    ) -> DataFrame:
        """Return rows changed since the last delivered report. Delivery advances the checkpoint."""
        changes = self._fact.changes_since(max(map(int, self._marks.names())))
        changed_rows = _get_changed_rows(changes, previous_aliases)
        report = with_names(warehouse, self._fact, changed_rows).select(*columns)
        if deliver:
            deliver(report)
            if changes.batch.number > changes.since_version:
                self._marks.create_text(str(changes.batch.number), "")
        return report


def _get_changed_rows(
    changes: TableChanges, previous_aliases: Mapping[str, str]
) -> DataFrame:
    """Return fact rows that are new or differ in the given counts, with the previous counts."""
    before = (
        changes.before()
        .select("fact_id", *previous_aliases)
        .withColumnsRenamed(previous_aliases)
    )
    joined = changes.after().join(before, "fact_id", "left")
    return joined.filter(array(*previous_aliases) != array(*previous_aliases.values()))
