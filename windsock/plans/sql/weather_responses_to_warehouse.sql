SELECT city AS city_name, event_timestamp::DATE AS full_date,
       round(min(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS min_temperature,
       round(max(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS max_temperature,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       round(favg(windspeed)::DECIMAL(18, 11), 2)::DOUBLE AS avg_windspeed
FROM response_readings
WHERE event_timestamp IS NOT NULL AND length(city) <= 50
GROUP BY ALL
