-- Every flight on the usable boards, as the body spells it.
SELECT response_id, (place - 1)::INTEGER AS entry_index,
       flight ->> '$.number' AS flight_number,
       flight ->> '$.airline.name' AS airline,
       flight ->> '$.departure.airport.iata' AS origin_iata,
       flight ->> '$.arrival.airport.iata' AS destination_iata,
       flight ->> '$.departure.scheduledTime.utc' AS scheduled_departure,
       flight ->> '$.arrival.scheduledTime.utc' AS scheduled_arrival,
       flight ->> '$.status' AS status,
       queried_airport, fetched_at
FROM (
    SELECT response_id, queried_airport, fetched_at,
           unnest(flights) AS flight, generate_subscripts(flights, 1) AS place
    FROM checked_boards
)
