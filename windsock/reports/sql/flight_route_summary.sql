SELECT origin_iata, destination_iata,
       count(*) AS total_flights,
       count(*) FILTER (status = 'Canceled') AS cancelled_flights,
       round((100 * cancelled_flights / total_flights)::DECIMAL(18, 11), 2)::DOUBLE
           AS cancellation_rate_pct
FROM flight_raw
GROUP BY origin_iata, destination_iata
ORDER BY ALL
