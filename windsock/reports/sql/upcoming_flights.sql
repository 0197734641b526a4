SELECT id, flight_number, airline, origin_iata, destination_iata, status,
       coalesce(scheduled_departure, scheduled_arrival) AS scheduled_time,
       date_trunc('minute', fetched_at) AS window_start
FROM flight_raw
WHERE status IS DISTINCT FROM 'Canceled'
  AND scheduled_time BETWEEN window_start AND window_start + INTERVAL 12 HOUR
