SELECT city, date_trunc('hour', event_timestamp) AS hour,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       round(favg(windspeed)::DECIMAL(18, 11), 2)::DOUBLE AS avg_windspeed,
       max(windspeed) AS max_windspeed,
       mode(weathercode ORDER BY weathercode) AS dominant_weathercode,
       count(*) AS reading_count
FROM weather_raw
GROUP BY ALL
ORDER BY city, hour
