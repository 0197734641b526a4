SELECT city, date_trunc('hour', event_timestamp) AS window_start,
       date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       max(windspeed) AS max_windspeed,
       mode(weathercode ORDER BY weathercode) AS dominant_weathercode
FROM valid_readings
GROUP BY ALL
