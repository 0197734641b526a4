SELECT city, window_start, window_start + INTERVAL 3 HOUR AS window_end,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       max(windspeed) AS max_windspeed,
       mode(weathercode ORDER BY weathercode) AS dominant_weathercode
FROM (
    SELECT *, date_trunc('hour', event_timestamp) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM weather_raw
)
GROUP BY ALL
