WITH days AS (
    SELECT city, event_timestamp::DATE AS day,
           round(favg(temperature)::DECIMAL(18, 11), 2) AS mean
    FROM weather_raw
    WHERE temperature IS NOT NULL
    GROUP BY ALL
)
SELECT today.city, today.day, today.mean::DOUBLE AS avg_temperature,
       (rank() OVER (PARTITION BY today.day ORDER BY today.mean DESC))::INTEGER AS warmth_rank,
       count(*) OVER (PARTITION BY today.day) AS cities_ranked,
       (today.mean - yesterday.mean)::DOUBLE AS change_from_previous
FROM days AS today
LEFT JOIN days AS yesterday ON yesterday.city = today.city AND yesterday.day = today.day - 1
