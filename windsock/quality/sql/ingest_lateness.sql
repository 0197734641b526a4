SELECT inserted_at::DATE AS inserted_date,
       CASE WHEN inserted_at IS NULL THEN 'unknown'
            WHEN inserted_at < event_timestamp THEN 'future'
            WHEN inserted_at < event_timestamp + INTERVAL 1 MINUTE THEN 'under_1m'
            WHEN inserted_at < event_timestamp + INTERVAL 1 HOUR THEN 'under_1h'
            WHEN inserted_at < event_timestamp + INTERVAL 24 HOUR THEN 'under_1d'
            ELSE 'older' END AS lateness,
       count(*) AS readings, count(DISTINCT (city, event_timestamp::DATE)) AS city_days,
       min(event_timestamp) AS oldest_event
FROM weather_raw
GROUP BY ALL
