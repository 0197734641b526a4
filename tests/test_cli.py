"""Integration tests that chain CLI commands as a deployment would."""

from __future__ import annotations

import inspect
import json

import pytest

from tests.support import assert_matches_sql, collect_multiset, create_df, make_reading
from windsock import cli
from windsock.plans import queries as loads
from windsock.plans.staging import COMPACTED_READINGS, import_readings
from windsock.streaming.alerts import FLIGHTS_UNDER_ALERT
from windsock.streaming.producers import get_seen_table


@pytest.fixture
def run(spark, sample_dir, staging, warehouse, tmp_path):
    """Return a function that runs a CLI command with the default options it accepts."""

    def run_job(name, **options):
        defaults = {
            "cities": f"{sample_dir}/tracked_cities.parquet",
            "airports": f"{sample_dir}/tracked_airports.parquet",
            "routes": f"{sample_dir}/tracked_routes.parquet",
            "data": sample_dir,
            "topic": f"{tmp_path}/topic",
            "staging": staging.root,
            "warehouse": warehouse.root,
            "checkpoint": f"{tmp_path}/checkpoints/{name}",
        }
        job_params = inspect.signature(cli.JOBS[name]).parameters
        job_options = {
            key: value for key, value in defaults.items() if key in job_params
        } | options
        cli.main(
            [
                name,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in job_options.items()
                ),
            ]
        )

    return run_job


def test_score_flights_uses_saved_model(run, spark, staging, tmp_path):
    run("import-staging")
    run("train-risk-model", until="2026-03-07", model=tmp_path / "model")
    run(
        "score-flights",
        since="2026-03-12",
        model=tmp_path / "model",
        output=tmp_path / "scored",
    )
    scored_df = spark.read.parquet(f"{tmp_path}/scored").filter("risk > 0 AND risk < 1")
    upcoming_flights_df = staging.flight_raw.read().filter(
        "scheduled_departure >= '2026-03-12T00:00:00Z'"
    )
    assert (
        collect_multiset(scored_df, "id")
        == collect_multiset(upcoming_flights_df, "id")
        != {}
    )


def test_compaction_replaces_small_files(run, spark, staging, capsys):
    seen_table = get_seen_table(staging, "any_job")
    for row_id in (1, 2):
        import_readings(
            create_df(spark, "weather_raw", [make_reading(row_id)]), staging.weather_raw
        )
        seen_table.append(
            spark.sql(
                f"SELECT {row_id} AS response_id, DATE '2026-03-08' AS fetch_date"
            )
        )
    run("merge-small-files", run_date="2026-03-16")
    run("list-superseded", keep_versions=1)
    assert len(capsys.readouterr().out.splitlines()) == 4
    for table in (staging.weather_raw, seen_table):
        assert (table.read().count(), len(table.read().inputFiles())) == (2, 1)


def test_audit_failure_exits_with_error(run, spark, staging):
    import_readings(
        create_df(spark, "weather_raw", [make_reading(1)]), staging.weather_raw
    )
    with pytest.raises(SystemExit, match="fact_weather_hourly: matches_staging"):
        run("audit")


def test_query_command_runs_named_query_and_rejects_unknown_name(
    spark, sample_dir, tmp_path
):
    output_path = f"{tmp_path}/result"
    cli.main(
        [
            "query",
            "--name=city_benchmarks",
            f"--data={sample_dir}",
            f"--output={output_path}",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_path), cli.QUERIES["city_benchmarks"], sample_dir
    )
    with pytest.raises(SystemExit, match="Unknown query"):
        cli.main(["query", "--name=nothing", f"--data={sample_dir}"])
