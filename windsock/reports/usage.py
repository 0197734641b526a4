"""Reports on flight API usage and how much of the billed data is retained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    nullif,
    posexplode_outer,
    trunc,
    when,
)

from windsock.feeds.flights import (
    USAGE_COUNTERS,
    aggregate_api_usage,
    explode_board_flights,
)
from windsock.feeds.responses import FLIGHT_PATHS, parse_boards
from windsock.functions.flights import ROUTE_COLUMNS, has_non_empty_route
from windsock.functions.times import utc_date
from windsock.operators.joins import lookup_join
from windsock.operators.ranking import rank_descending
from windsock.schemas import USAGE_COLUMNS
from windsock.sources.scratch import materialize


def usage_summary(usage: DataFrame) -> DataFrame:
    """Return the stored daily usage counters, newest first."""
    return usage.select(*USAGE_COLUMNS).orderBy(
        desc("usage_date"), "provider", "endpoint"
    )


def quota_burn(
    usage: DataFrame, responses: DataFrame, monthly_cap: int = 100_000
) -> DataFrame:
    """Compare each provider's month-to-date usage with the monthly unit quota.

    `responses` holds the landed board responses not yet included in the stored counters.
    """
    daily_usage = (
        usage.select(*USAGE_COLUMNS)
        .unionByName(aggregate_api_usage(parse_boards(responses)))
        .groupBy("provider", "usage_date")
        .agg(*(F.sum(name).alias(name) for name in USAGE_COUNTERS))
    )
    month_to_date = Window.partitionBy(
        "provider", trunc("usage_date", "month")
    ).orderBy("usage_date")
    return (
        daily_usage.withColumns(
            {
                "month_requests": F.sum("request_count").over(month_to_date),
                "month_units": F.sum("unit_count").over(month_to_date),
            }
        )
        .withColumn("units_left", monthly_cap - col("month_units"))
        .withColumn("over_cap", col("units_left") < 0)
    )


def board_yield(responses: DataFrame, routes: DataFrame) -> DataFrame:
    """Count API calls and break down billed units by filter outcome, per airport and day."""
    entries = parse_boards(responses).select(
        "queried_airport",
        utc_date("fetched_at").alias("usage_date"),
        col("flights").isNotNull().alias("usable"),
        posexplode_outer("flights").alias("entry_index", "flight"),
    )
    iata_columns = (
        col(f"flight.{FLIGHT_PATHS[name]}").alias(name) for name in ROUTE_COLUMNS
    )
    # Count each call on its first entry so response bodies are parsed only once.
    is_first_entry = coalesce("entry_index", lit(0)) == 0
    route_counts = entries.groupBy("queried_airport", "usage_date", *iata_columns).agg(
        count_if(is_first_entry).alias("calls"),
        count_if(is_first_entry & col("usable")).alias("usable_calls"),
        count("entry_index").alias("units"),
    )
    filter_outcome = (
        when(~has_non_empty_route(), "without_endpoint")
        .when(col("listed"), "kept")
        .otherwise("untracked")
    )
    return (
        lookup_join(route_counts, _mark_listed_routes(routes), ROUTE_COLUMNS)
        .withColumn("fate", filter_outcome)
        .groupBy("queried_airport", "usage_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("calls", "usable_calls", "units")),
            *(
                expr(f"sum(if(fate = '{name}', units, 0)) AS {name}")
                for name in ("without_endpoint", "untracked", "kept")
            ),
        )
    )


def untracked_routes(responses: DataFrame, routes: DataFrame) -> DataFrame:
    """Rank the untracked routes in board responses by observation count within each origin."""
    route_counts = (
        explode_board_flights(parse_boards(responses))
        .filter(has_non_empty_route())
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            count("*").alias("sightings"),
            count_distinct(nullif("airline", lit(""))).alias("airlines"),
        )
    )
    untracked = materialize(
        route_counts.join(routes, ROUTE_COLUMNS, "left_anti"), "untracked-routes"
    )
    reversed_routes = _mark_listed_routes(
        routes.select(*reversed(ROUTE_COLUMNS)).toDF(*ROUTE_COLUMNS)
    )
    ranked = rank_descending(untracked, "origin_iata", "sightings").join(
        reversed_routes, ROUTE_COLUMNS, "left"
    )
    return ranked.selectExpr(
        *route_counts.columns,
        "listed IS NOT NULL AS reverse_tracked",
        "rank AS rank_at_origin",
    )


def _mark_listed_routes(routes: DataFrame) -> DataFrame:
    return routes.select(*ROUTE_COLUMNS).distinct().withColumn("listed", lit(True))
