SELECT * EXCLUDE (id, queried_airport, inserted_at, scheduled_time)
FROM (SELECT *, coalesce(scheduled_departure, scheduled_arrival) AS scheduled_time FROM flight_raw)
QUALIFY row_number() OVER (
    PARTITION BY flight_number, origin_iata, destination_iata, scheduled_time
    ORDER BY fetched_at DESC, id DESC
) = 1
ORDER BY flight_number, origin_iata, destination_iata, scheduled_time
