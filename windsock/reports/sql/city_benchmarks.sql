SELECT city,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS overall_avg_temperature,
       round(favg(windspeed)::DECIMAL(18, 11), 2)::DOUBLE AS overall_avg_windspeed,
       count(*) AS total_readings
FROM weather_raw
GROUP BY ALL
ORDER BY overall_avg_temperature DESC NULLS FIRST, city
