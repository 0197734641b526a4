SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_id, full_date,
       year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month,
       day(full_date)::INTEGER AS day, dayofweek(full_date)::INTEGER AS day_of_week,
       isodow(full_date) > 5 AS is_weekend, max(feed) AS added_by
FROM (
    SELECT event_timestamp::DATE AS full_date, 'weather' AS feed FROM weather_raw
    UNION ALL
    SELECT full_date, 'flight' FROM staged_flights
)
GROUP BY full_date
