SELECT city AS city_name, event_timestamp::DATE AS full_date,
       hour(event_timestamp)::INTEGER AS hour,
       nullif(count(id), 0) AS previous_count, count(*) AS reading_count,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       round(favg(windspeed)::DECIMAL(18, 11), 2)::DOUBLE AS avg_windspeed,
       max(windspeed) AS max_windspeed,
       mode(weathercode ORDER BY weathercode) AS dominant_weathercode
FROM (SELECT * FROM weather_raw UNION ALL BY NAME SELECT * FROM valid_readings)
GROUP BY ALL
HAVING count(msg_offset) > 0
