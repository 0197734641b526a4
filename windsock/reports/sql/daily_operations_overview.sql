SELECT full_date, isodow(full_date) > 5 AS is_weekend,
       count(city) AS readings, count(DISTINCT city) AS cities,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       max(windspeed) AS max_windspeed,
       count(*) FILTER (routed AND status IS DISTINCT FROM 'Canceled') AS scheduled_flights,
       count(*) FILTER (routed AND status = 'Canceled') AS cancelled_flights,
       coalesce(sum(request_count), 0)::BIGINT AS api_requests,
       coalesce(sum(unit_count), 0)::BIGINT AS api_units
FROM (
    SELECT event_timestamp::DATE AS full_date, city, temperature, windspeed FROM weather_raw
    UNION ALL BY NAME
    SELECT full_date, status, origin_iata || destination_iata IS NOT NULL AS routed
    FROM staged_flights
    UNION ALL BY NAME
    SELECT usage_date AS full_date, request_count, unit_count FROM api_usage_tracker
)
GROUP BY full_date
