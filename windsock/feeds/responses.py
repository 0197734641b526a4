"""Parse, validate and deduplicate landed API responses."""

from __future__ import annotations

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    get,
    lit,
    transform,
    when,
)

from windsock.functions.json_values import fits_int, all_strings_or_null, parse_object
from windsock.operators.frames import evaluate_once, repartition_for_parsing
from windsock.schemas import MEASURE_COLUMNS

# The column that holds the requested location in each feed's responses.
LOCATION_COLUMNS = {"weather": "city", "flight": "queried_airport"}
# Maps each measure to its hourly array in an archive response.
HOURLY_ARRAY_FIELDS = {
    "temperature": "temperature_2m",
    "windspeed": "windspeed_10m",
    "winddirection": "winddirection_10m",
    "weathercode": "weathercode",
}
# Maps each message field to its JSON path in a flight board entry.
FLIGHT_PATHS = {
    "flight_number": "number",
    "airline": "airline.name",
    "origin_iata": "departure.airport.iata",
    "destination_iata": "arrival.airport.iata",
    "scheduled_departure": "departure.scheduledTime.utc",
    "scheduled_arrival": "arrival.scheduledTime.utc",
    "status": "status",
}


def is_successful_response() -> Column:
    """Return whether the request received a non-error HTTP status, regardless of the body."""
    return coalesce(col("http_status") < 400, lit(False))


def parse_weather_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per response, with its `current` or `hourly` block or a rejection `reason`.

    An archive response is rejected entirely if any measure array is shorter than its time array.
    """
    endpoint = when(is_successful_response(), col("endpoint"))
    parsed_df = repartition_for_parsing(responses_df).withColumns(
        {
            "live": when(endpoint == "current", _parse_current_block("double")),
            "archive": when(endpoint == "archive", _parse_hourly_block("string")),
        }
    )
    blocks_df = evaluate_once(
        parsed_df,
        current=when(_is_complete_current(col("live")), col("live")),
        hourly=when(_is_complete_hourly(col("archive")), col("archive")),
    ).drop("live", "archive")
    return _validate_and_deduplicate(
        blocks_df, col("current").isNotNull() | col("hourly").isNotNull()
    )


def parse_boards(responses_df: DataFrame) -> DataFrame:
    """Return one row per response, with its `flights` and billed `units` or a rejection `reason`.

    `flights` holds the departures followed by the arrivals. A missing or null array counts as empty.
    """
    parsed_df = repartition_for_parsing(responses_df).withColumn(
        "listed", when(is_successful_response(), _parse_board_flights("string"))
    )
    flights = col("listed")
    is_well_formed = forall(
        flights, lambda flight: flight.isNotNull()
    ) & all_strings_or_null(
        _flatten_flight_values(flights),
        _flatten_flight_values(_parse_board_flights("variant")),
    )
    boards_df = evaluate_once(parsed_df, flights=when(is_well_formed, flights)).drop(
        "listed"
    )
    boards_df = boards_df.withColumn("units", array_size("flights"))
    return _validate_and_deduplicate(boards_df, col("flights").isNotNull())


def join_tracked_locations(
    parsed_df: DataFrame, locations_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join to `locations_df` and reject unmatched responses as untracked."""
    joined_df = parsed_df.join(
        locations_df.withColumn("is_tracked", lit(True)), join_key, "left"
    )
    untracked_reason = when(col("is_tracked").isNull(), "untracked")
    return joined_df.withColumn("reason", coalesce("reason", untracked_reason)).drop(
        "is_tracked"
    )


def rejected_responses(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's rejected responses in the quarantine schema shared by both feeds."""
    return parsed_df.filter("reason IS NOT NULL").select(
        lit(feed).alias("feed"),
        "response_id",
        "provider",
        "endpoint",
        col(LOCATION_COLUMNS[feed]).alias("place"),
        "fetched_at",
        "http_status",
        "body",
        "reason",
    )


def _validate_and_deduplicate(parsed_df: DataFrame, is_valid: Column) -> DataFrame:
    """Add the rejection `reason` and deduplicate by `response_id`."""
    reason = (
        when(is_valid, None)
        .when(col("http_status").isNull(), "no_answer")
        .when(~is_successful_response(), "http_error")
        .when(parse_object(col("body"), "any: string").isNull(), "malformed")
        .otherwise("wrong_shape")
    )
    # Only quarantined rows need `body` downstream, so null it for valid rows to reduce shuffle size.
    validated_df = parsed_df.withColumns(
        {"reason": reason, "body": when(~is_valid, col("body"))}
    )
    return validated_df.dropDuplicates(["response_id"])


def _parse_current_block(value_type: str) -> Column:
    measures_ddl = ", ".join(f"{name}: {value_type}" for name in MEASURE_COLUMNS)
    return parse_object(col("body"), f"current_weather: struct<{measures_ddl}>")[
        "current_weather"
    ]


def _parse_hourly_block(time_type: str) -> Column:
    measures_ddl = ", ".join(
        f"{name}: array<double>" for name in HOURLY_ARRAY_FIELDS.values()
    )
    fields_ddl = f"hourly: struct<time: array<{time_type}>, {measures_ddl}>"
    return parse_object(col("body"), fields_ddl)["hourly"]


def _is_valid_weather_code(value: Column) -> Column:
    return value.isNull() | fits_int(value)


def _has_all_measures(block: Column) -> Column:
    return forall(
        array(*(block[name] for name in MEASURE_COLUMNS)),
        lambda value: value.isNotNull(),
    )


def _is_complete_current(block: Column) -> Column:
    # An explicit JSON null parses to a non-null variant, so only a missing key gives SQL NULL.
    has_all_keys = exists(array(_parse_current_block("variant")), _has_all_measures)
    is_complete = _is_valid_weather_code(block["weathercode"]) & (
        _has_all_measures(block) | has_all_keys
    )
    return when(block.isNotNull(), is_complete)


def _is_complete_hourly(block: Column) -> Column:
    times = block["time"]
    is_complete = forall(times, lambda time: time.isNotNull())
    for name in HOURLY_ARRAY_FIELDS.values():
        is_complete &= array_size(block[name]) >= array_size(times)
    return (
        is_complete
        & forall(block["weathercode"], _is_valid_weather_code)
        & all_strings_or_null(times, _parse_hourly_block("variant")["time"])
    )


def _parse_board_flights(value_type: str) -> Column:
    movement_ddl = f"struct<airport: struct<iata: {value_type}>, scheduledTime: struct<utc: {value_type}>>"
    flights_ddl = f"""array<struct<
        number: {value_type}, status: {value_type}, airline: struct<name: {value_type}>,
        departure: {movement_ddl}, arrival: {movement_ddl}
    >>"""

    def concat_flights(board: Column) -> Column:
        flight_arrays = (
            coalesce(board[name], array()) for name in ("departures", "arrivals")
        )
        return when(board.isNotNull(), concat(*flight_arrays))

    board = parse_object(
        col("body"), f"departures: {flights_ddl}, arrivals: {flights_ddl}"
    )
    return get(transform(array(board), concat_flights), 0)


def _flatten_flight_values(flights: Column) -> Column:
    def extract_values(flight: Column) -> Column:
        paths = (path.split(".") for path in FLIGHT_PATHS.values())
        return array(*(reduce(getitem, path, flight) for path in paths))

    return flatten(transform(flights, extract_values))
