WITH hours AS (
    SELECT city, date_trunc('hour', event_timestamp) AS hour,
           mode(weathercode ORDER BY weathercode) AS dominant_weathercode,
           max(windspeed) >= 60 AS high_wind
    FROM weather_raw
    GROUP BY ALL
)
SELECT dominant_weathercode, high_wind,
       count(*) AS total_flights,
       count(*) FILTER (status = 'Canceled') AS cancelled_flights,
       round((100 * cancelled_flights / total_flights)::DECIMAL(18, 11), 2)::DOUBLE
           AS cancellation_rate_pct
FROM flight_raw
LEFT JOIN tracked_airports AS airport ON iata_code = origin_iata
LEFT JOIN hours ON hours.city = airport.city AND hour = date_trunc('hour', scheduled_departure)
WHERE scheduled_departure IS NOT NULL
GROUP BY dominant_weathercode, high_wind
