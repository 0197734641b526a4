SELECT CASE grouping(airline, origin_iata) WHEN 0 THEN 'route' WHEN 1 THEN 'airline' ELSE 'all' END
           AS grain,
       airline, origin_iata, destination_iata,
       count(*) AS total_flights,
       count(*) FILTER (status = 'Canceled') AS cancelled_flights,
       round((100 * cancelled_flights / total_flights)::DECIMAL(18, 11), 2)::DOUBLE
           AS cancellation_rate_pct,
       count(DISTINCT full_date) AS active_days
FROM (SELECT * REPLACE (coalesce(airline, '') AS airline) FROM staged_flights)
WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL
GROUP BY GROUPING SETS ((airline, origin_iata, destination_iata), (airline), ())
HAVING count(*) > 0
