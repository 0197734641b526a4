-- The staged flights with their dedup key and event date.
SELECT *, coalesce(scheduled_departure, scheduled_arrival, fetched_at)::DATE AS full_date,
       coalesce(scheduled_departure, scheduled_arrival)::VARCHAR || '|' || coalesce(airline, '')
           || '|' || coalesce(origin_iata, '') || '|' || coalesce(destination_iata, '') AS dedup_key
FROM flight_raw
