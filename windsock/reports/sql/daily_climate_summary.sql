SELECT city, event_timestamp::DATE AS day,
       round(min(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS min_temperature,
       round(max(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS max_temperature,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       round(favg(windspeed)::DECIMAL(18, 11), 2)::DOUBLE AS avg_windspeed
FROM weather_raw
GROUP BY ALL
ORDER BY city, day
