SELECT 'hourly' AS grain, city AS city_name, event_timestamp::DATE AS full_date,
       hour(event_timestamp)::INTEGER AS hour,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       round(favg(windspeed)::DECIMAL(18, 11), 2)::DOUBLE AS avg_windspeed,
       max(windspeed) AS max_windspeed,
       mode(weathercode ORDER BY weathercode) AS dominant_weathercode,
       count(*) AS reading_count
FROM weather_raw
GROUP BY ALL
UNION ALL BY NAME
SELECT 'daily' AS grain, city AS city_name, event_timestamp::DATE AS full_date,
       round(min(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS min_temperature,
       round(max(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS max_temperature,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       round(favg(windspeed)::DECIMAL(18, 11), 2)::DOUBLE AS avg_windspeed
FROM weather_raw
GROUP BY ALL
