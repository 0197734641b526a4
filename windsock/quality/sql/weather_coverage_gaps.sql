SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (
    SELECT city, lag(hour) OVER (PARTITION BY city ORDER BY hour) + INTERVAL 1 HOUR AS gap_start,
           hour AS gap_end
    FROM (
        SELECT DISTINCT city, date_trunc('hour', event_timestamp) AS hour
        FROM weather_raw
        WHERE coalesce(temperature, windspeed, winddirection, weathercode) IS NOT NULL
    )
)
WHERE gap_start < gap_end
