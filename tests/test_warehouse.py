"""Tests for dimensions, incremental refreshes and staging batch jobs."""

from __future__ import annotations
from datetime import date

from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_inputs
from tests.support import (
    make_archive_body,
    utc_timestamp,
    collect_multiset,
    create_df,
    make_reading,
    make_response,
    collect_tuples,
)
from windsock.plans import queries
from windsock.plans import staging as staging_jobs


def is_in_first_load(row) -> bool:
    return row["inserted_at"] is not None and row["inserted_at"] < queries.FIRST_LOAD_AT


def test_imports_are_idempotent(spark, staging):
    inputs = generate_edge_case_inputs()
    for import_job, table in (
        (staging_jobs.import_readings, staging.weather_raw),
        (staging_jobs.import_flights, staging.flight_raw),
        (staging_jobs.import_usage, staging.api_usage_tracker),
    ):
        df = create_df(spark, table.spec.name, inputs[table.spec.name])
        import_job(df, table)
        import_job(df, table)
        assert collect_multiset(table.read(), *df.columns) == collect_multiset(df)


def test_extended_backfill_inserts_only_older_hours(spark, staging):
    body = make_archive_body(time=["2026-02-28T23:00", "2026-03-01T00:00"])
    response_rows = [
        make_response(1, body, "archive"),
        make_response(2, "<html>", "archive"),
    ]
    responses_df = create_df(spark, "weather_responses", response_rows)
    cities_df = create_df(spark, "tracked_cities", [("Aru", 1.5, 2.5)])
    staging_jobs.load_backfill(responses_df, cities_df, staging)
    assert collect_tuples(staging.weather_raw.read(), "event_timestamp") == [
        (utc_timestamp("03-01 00:00"),)
    ]
    staging_jobs.load_backfill(responses_df, cities_df, staging, days_back=8)
    assert sorted(collect_tuples(staging.weather_raw.read(), "entry_index")) == [
        (0,),
        (1,),
    ]
    assert collect_tuples(staging.rejected_responses.read(), "body", "reason") == [
        ("<html>", "malformed")
    ]


def test_backfill_reads_only_affected_partitions(spark, staging, tmp_path):
    older_df = create_df(spark, "weather_raw", [make_reading(1, time="01-01 10:00")])
    staging_jobs.import_readings(older_df, staging.weather_raw)
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"unreadable on purpose")
    responses_df = create_df(
        spark, "weather_responses", [make_response(1, make_archive_body(), "archive")]
    )
    staging_jobs.load_backfill(
        responses_df, create_df(spark, "tracked_cities", [("Aru", 1, 2)]), staging
    )
    assert staging.weather_raw.read(["2026-03-07"]).count() == 2


def test_compacts_only_partitions_older_than_backfill_window(spark, staging):
    table = staging.weather_raw
    for load_index in range(2):
        rows = [
            make_reading(10 * load_index + day, time=f"03-0{day} 10:00")
            for day in (4, 5)
        ]
        staging_jobs.import_readings(create_df(spark, "weather_raw", rows), table)
    staging_jobs.compact_small_files(table, date(2026, 3, 12))
    assert [
        len(table.file_sizes(table.state(), f"2026-03-0{day}")) for day in (4, 5)
    ] == [1, 2]


def test_compact_readings_is_idempotent(spark, staging):
    table = staging.upsert_table(staging_jobs.COMPACTED_READINGS)
    readings = generate_edge_case_inputs()["weather_raw"]
    staging_jobs.compact_readings(create_df(spark, "weather_raw", readings), table)
    expected = collect_multiset(table.read())
    staging_jobs.compact_readings(table.read(), table)
    assert collect_multiset(table.read()) == expected
    assert collect_tuples(table.read(), F.sum("copies")) == [(len(readings),)]
