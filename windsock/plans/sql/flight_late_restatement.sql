WITH earlier AS (
    SELECT origin_iata, destination_iata,
           coalesce(scheduled_departure, scheduled_arrival, fetched_at)::DATE AS full_date,
           coalesce(airline, '') AS airline,
           count(*) FILTER (status IS DISTINCT FROM 'Canceled') AS scheduled_flights,
           count(*) FILTER (status = 'Canceled') AS cancelled_flights
    FROM flight_raw
    WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL
    GROUP BY ALL
), later AS (
    SELECT origin_iata, destination_iata,
           coalesce(scheduled_departure, scheduled_arrival, fetched_at)::DATE AS full_date,
           coalesce(airline, '') AS airline,
           count(*) FILTER (status IS DISTINCT FROM 'Canceled') AS scheduled_flights,
           count(*) FILTER (status = 'Canceled') AS cancelled_flights
    FROM merged_flights
    WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL
    GROUP BY ALL
)
SELECT origin_iata, destination_iata, full_date, airline,
       earlier.scheduled_flights AS previous_scheduled,
       earlier.cancelled_flights AS previous_cancelled,
       changed.scheduled_flights, changed.cancelled_flights
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) AS changed
LEFT JOIN earlier USING (origin_iata, destination_iata, full_date, airline)
