SELECT origin_iata, destination_iata,
       coalesce(scheduled_departure, scheduled_arrival, fetched_at)::DATE AS full_date,
       coalesce(airline, '') AS airline,
       count(*) FILTER (status IS DISTINCT FROM 'Canceled') AS scheduled_flights,
       count(*) FILTER (status = 'Canceled') AS cancelled_flights
FROM flight_raw
WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL
GROUP BY ALL
