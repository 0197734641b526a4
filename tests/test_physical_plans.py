"""Test the physical plan properties that determine whether jobs scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from windsock.cli import QUERIES
from windsock.feeds.messages import filter_accepted, decode_readings
from windsock.operators.joins import lookup_join
from windsock.sources.inputs import read_input

REPORTS = [name for name, query in QUERIES.items() if "reports" in query.__module__]


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    unbroadcast, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](unbroadcast, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython|InPandas", plan
    )


def test_hourly_summary_prunes_columns_and_uses_hash_aggregates(
    unbroadcast, sample_dir
):
    plan = get_physical_plan(QUERIES["hourly_weather_summary"](unbroadcast, sample_dir))
    scanned_columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert scanned_columns == [
        "city",
        "temperature",
        "windspeed",
        "weathercode",
        "event_timestamp",
    ]
    assert not re.search("SortAggregate|ObjectHashAggregate", plan)


def test_alert_threshold_filters_are_pushed_down(unbroadcast, sample_dir):
    plan = get_physical_plan(QUERIES["weather_alert_episodes"](unbroadcast, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(windspeed,60.0\)", plan)


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    valid_df = filter_accepted(
        decode_readings(read_input(spark, sample_dir, "weather_messages"))
    )
    assert (
        get_physical_plan(valid_df.where("temperature > 0 AND city != ''")).count(
            "from_json"
        )
        == 2
    )


def test_lookup_join_splits_skewed_partitions(unbroadcast):
    skewed_df = unbroadcast.range(0, 200_000, 1, 8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    lookup_df = unbroadcast.range(1000).groupBy(col("id").alias("key")).count()
    totals_df = (
        lookup_join(skewed_df, lookup_df, ["key"])
        .groupBy("key", "count")
        .agg(F.sum("id"))
    )
    totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_daily_ranking_scans_readings_once(unbroadcast, sample_dir):
    ranking_df = QUERIES["city_daily_benchmark"](unbroadcast, sample_dir)
    ranking_df.collect()
    assert (
        get_physical_plan(ranking_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
