SELECT * EXCLUDE (inserted_at), count(*) OVER (PARTITION BY city, event_timestamp) AS copies
FROM weather_raw
QUALIFY id = max(id) OVER (PARTITION BY city, event_timestamp)
