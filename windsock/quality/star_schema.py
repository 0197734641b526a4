"""Star schema integrity checks, used in place of the constraints a database would enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from windsock.functions.flights import event_date, has_non_null_route
from windsock.functions.times import utc_date
from windsock.operators.constraints import find_duplicate_keys, count_orphan_rows
from windsock.operators.frames import union_all
from windsock.plans import facts
from windsock.plans.warehouse import foreign_keys
from windsock.sources.stores import Staging, Warehouse
from windsock.sources.tables import Table


def find_missing_dimension_members(
    warehouse: Warehouse, readings: DataFrame, flights: DataFrame
) -> DataFrame:
    """Find cities, airports and dates that facts built from staging reference but dimensions lack.

    Returns `fact_table`, `foreign_key`, `missing_value` and the `orphan_rows` that would be lost.
    """

    def audit_foreign_keys(fact_table: Table, fact_rows: DataFrame) -> DataFrame:
        fks = foreign_keys(warehouse, fact_table)
        dimension_keys = {fk.column: fk.members().select(fk.natural_key) for fk in fks}
        referenced_keys = fact_rows.select(
            *(col(fk.natural_key).alias(fk.column) for fk in fks)
        )
        return count_orphan_rows(referenced_keys, dimension_keys).select(
            lit(fact_table.spec.name).alias("fact_table"), "*"
        )

    hourly_partials = facts.weather_partials(readings)
    return union_all(
        [
            audit_foreign_keys(
                warehouse.fact_weather_hourly, facts.weather_hourly(hourly_partials)
            ),
            audit_foreign_keys(
                warehouse.fact_weather_daily, facts.weather_daily(hourly_partials)
            ),
            audit_foreign_keys(
                warehouse.fact_flight_daily,
                facts.flight_daily(facts.flight_partials(flights)),
            ),
        ]
    )


def check_integrity(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Return one row per `table_name` and `check_name`, with 0 `violations` if the check passes.

    'unique_key' and 'unique_id' count duplicate values, 'foreign_keys' counts references to missing
    dimension members, and 'matches_staging' counts dates whose total does not reconcile with
    staging. The keys of the staged flights and usage counters are also checked for uniqueness.
    """
    readings = staging.weather_raw.read()
    flights = staging.flight_raw.read()
    results = [
        _build_check_result(
            table, "unique_key", find_duplicate_keys(table.read(), table.spec.key)
        )
        for table in (staging.flight_raw, staging.api_usage_tracker)
    ]
    for table in warehouse.published_tables():
        stored = table.read()
        results += [
            _build_check_result(
                table, "unique_key", find_duplicate_keys(stored, table.spec.key)
            ),
            _build_check_result(
                table, "unique_id", find_duplicate_keys(stored, [table.spec.id_column])
            ),
        ]
        if fks := foreign_keys(warehouse, table):
            dimension_keys = {fk.column: fk.members().select(fk.column) for fk in fks}
            orphan_counts = count_orphan_rows(stored, dimension_keys)
            results.append(
                _build_check_result(
                    table, "foreign_keys", orphan_counts, F.sum("orphan_rows")
                )
            )
    reading_dates = readings.select(utc_date("event_timestamp"))
    flight_dates = flights.filter(has_non_null_route()).select(event_date())
    reconciliations = [
        (warehouse.fact_weather_hourly, "reading_count", reading_dates),
        (
            warehouse.fact_flight_daily,
            "scheduled_flights + cancelled_flights",
            flight_dates,
        ),
    ]
    for fact_table, count_expr, staged_dates in reconciliations:
        stored = fact_table.read().join(warehouse.dim_date.read(), "date_id")
        results.append(
            _build_check_result(
                fact_table,
                "matches_staging",
                _find_count_mismatches(stored, count_expr, staged_dates),
            )
        )
    return union_all(results)


def _find_count_mismatches(
    stored: DataFrame, count_expr: str, staged_dates: DataFrame
) -> DataFrame:
    fact_counts = stored.selectExpr("full_date", f"{count_expr} AS amount")
    by_date = fact_counts.union(staged_dates.withColumn("amount", lit(-1))).groupBy(
        "full_date"
    )
    return by_date.agg(F.sum("amount").alias("balance")).filter("balance != 0")


def _build_check_result(
    table: Table, check_name: str, failures: DataFrame, count_agg: Column | None = None
) -> DataFrame:
    violation_count = count("*") if count_agg is None else coalesce(count_agg, lit(0))
    return failures.agg(violation_count.alias("violations")).select(
        lit(table.spec.name).alias("table_name"),
        lit(check_name).alias("check_name"),
        "violations",
    )
