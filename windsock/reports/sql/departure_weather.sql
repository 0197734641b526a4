SELECT flight.id AS flight_id, origin_iata, scheduled_departure, status, airport.city,
       event_timestamp AS observed_at, temperature, windspeed, weathercode
FROM flight_raw AS flight
LEFT JOIN tracked_airports AS airport ON iata_code = origin_iata
LEFT JOIN weather_raw AS reading ON reading.city = airport.city
    AND event_timestamp BETWEEN scheduled_departure - INTERVAL 3 HOUR AND scheduled_departure
WHERE scheduled_departure IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight.id ORDER BY event_timestamp DESC, reading.id DESC
) = 1
