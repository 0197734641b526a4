"""Column expressions for flight keys, dates and counts, using the staging table's column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, count_if, lit

from windsock.functions.means import percentage
from windsock.functions.times import to_utc_ntz, utc_date

ROUTE_COLUMNS = ["origin_iata", "destination_iata"]
# The provider's spelling. No other status counts as a cancellation.
CANCELLED_STATUS = "Canceled"


def schedule_time() -> Column:
    """Return the scheduled departure, falling back to the scheduled arrival."""
    return coalesce("scheduled_departure", "scheduled_arrival")


def event_date() -> Column:
    """Return the UTC date of the flight's schedule time, falling back to `fetched_at`."""
    return utc_date(coalesce(schedule_time(), "fetched_at"))


def dedup_key_parts() -> list[Column]:
    """Return the dedup key's airline, origin and destination, with nulls as empty strings."""
    return [coalesce(name, lit("")).alias(name) for name in ("airline", *ROUTE_COLUMNS)]


def dedup_key(scheduled_at: Column | None = None) -> Column:
    """Build a pipe-delimited key from schedule time, airline and route; null if the time is null.

    The flight number is excluded because airlines reuse each other's numbers. Pass `scheduled_at`
    to override the schedule time when the rows do not store it as a timestamp.
    """
    scheduled_at = schedule_time() if scheduled_at is None else scheduled_at
    time_text = to_utc_ntz(scheduled_at).cast("string")
    return concat(time_text, lit("+00|"), concat_ws("|", *dedup_key_parts()))


def is_cancelled() -> Column:
    """Return whether the flight is cancelled; false for a null status."""
    return col("status").eqNullSafe(CANCELLED_STATUS)


def has_non_null_route() -> Column:
    """Return whether both airport codes are non-null, as the warehouse requires."""
    return col("origin_iata").isNotNull() & col("destination_iata").isNotNull()


def has_non_empty_route() -> Column:
    """Return whether both airport codes are non-null and non-empty, as the feed requires."""
    return (
        has_non_null_route()
        & (col("origin_iata") != "")
        & (col("destination_iata") != "")
    )


def flight_counts() -> list[Column]:
    """Return aggregate expressions for `total_flights` and `cancelled_flights`."""
    return [
        count("*").alias("total_flights"),
        count_if(is_cancelled()).alias("cancelled_flights"),
    ]


def summed_flight_counts() -> list[Column]:
    """Return aggregate expressions that roll up the `flight_counts` columns."""
    return [F.sum(name).alias(name) for name in ("total_flights", "cancelled_flights")]


def cancellation_rate() -> Column:
    """Compute the percentage of cancelled flights from the `flight_counts` columns."""
    return percentage("cancelled_flights", "total_flights").alias(
        "cancellation_rate_pct"
    )
