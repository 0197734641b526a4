WITH times AS (
    SELECT DISTINCT sent, CASE WHEN regexp_full_match(
        sent,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?'
    ) THEN try_cast(
        sent[:16] || if(sent[17] = ':', '', ':00') || sent[17:] AS TIMESTAMPTZ
    ) END AS instant
    FROM (SELECT unnest([scheduled_departure, scheduled_arrival]) AS sent FROM kept_board_flights)
), sightings AS (
    SELECT flight.*, coalesce(departure.instant, arrival.instant) AS scheduled_time
    FROM kept_board_flights AS flight
    LEFT JOIN times AS departure ON departure.sent = scheduled_departure
    LEFT JOIN times AS arrival ON arrival.sent = scheduled_arrival
    WHERE (scheduled_departure IS NULL OR departure.instant IS NOT NULL)
      AND (scheduled_arrival IS NULL OR arrival.instant IS NOT NULL)
      AND greatest(
          length(flight_number) - 20, length(airline) - 100, length(status) - 30,
          length(origin_iata) - 10, length(destination_iata) - 10, length(queried_airport) - 10
      ) <= 0
    QUALIFY scheduled_time IS NULL OR row_number() OVER (
        PARTITION BY scheduled_time, coalesce(airline, ''), origin_iata, destination_iata
        ORDER BY response_id DESC, entry_index DESC
    ) = 1
)
SELECT origin_iata, destination_iata, coalesce(scheduled_time, fetched_at)::DATE AS full_date,
       coalesce(airline, '') AS airline,
       count(*) FILTER (status IS DISTINCT FROM 'Canceled') AS scheduled_flights,
       count(*) FILTER (status = 'Canceled') AS cancelled_flights
FROM sightings
GROUP BY ALL
