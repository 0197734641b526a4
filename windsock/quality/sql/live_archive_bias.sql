WITH hours AS (
    SELECT city,
           round((favg(temperature) FILTER (event_timestamp <> hour))::DECIMAL(18, 11), 2)
           - round((favg(temperature) FILTER (event_timestamp = hour))::DECIMAL(18, 11), 2)
               AS difference
    FROM (SELECT *, date_trunc('hour', event_timestamp) AS hour FROM weather_raw)
    GROUP BY city, hour
)
SELECT city, count(*) AS compared_hours,
       round(favg(difference)::DECIMAL(18, 11), 2)::DOUBLE AS mean_difference,
       round(favg(abs(difference))::DECIMAL(18, 11), 2)::DOUBLE AS mean_abs_difference,
       max(abs(difference))::DOUBLE AS max_abs_difference
FROM hours
WHERE difference IS NOT NULL
GROUP BY city
