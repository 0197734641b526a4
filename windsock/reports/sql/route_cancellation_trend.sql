WITH days AS (
    SELECT origin_iata, destination_iata, full_date,
           count(*) AS total_flights, count(*) FILTER (status = 'Canceled') AS cancelled_flights
    FROM staged_flights
    WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT today.*, sum(past.total_flights)::BIGINT AS total_7d,
           sum(past.cancelled_flights)::BIGINT AS cancelled_7d
    FROM days AS today JOIN days AS past USING (origin_iata, destination_iata)
    WHERE past.full_date BETWEEN today.full_date - 6 AND today.full_date
    GROUP BY ALL
)
SELECT *, round((100 * cancelled_7d / total_7d)::DECIMAL(18, 11), 2)::DOUBLE AS rate_7d_pct
FROM weeks
