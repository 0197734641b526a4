-- The valid messages on the flight topic, as typed rows with their dedup key.
SELECT msg_offset,
       max(as_text) FILTER (name = 'flight_number') AS flight_number,
       max(as_text) FILTER (name = 'airline') AS airline,
       max(as_text) FILTER (name = 'origin_iata') AS origin_iata,
       max(as_text) FILTER (name = 'destination_iata') AS destination_iata,
       max(as_time) FILTER (name = 'scheduled_departure') AS scheduled_departure,
       max(as_time) FILTER (name = 'scheduled_arrival') AS scheduled_arrival,
       max(as_text) FILTER (name = 'status') AS status,
       max(as_text) FILTER (name = 'queried_airport') AS queried_airport,
       max(as_time) FILTER (name = 'fetched_at') AS fetched_at,
       coalesce(scheduled_departure, scheduled_arrival)::VARCHAR || '|' || coalesce(airline, '')
           || '|' || coalesce(origin_iata, '') || '|' || coalesce(destination_iata, '') AS dedup_key
FROM flight_message_fields ANTI JOIN flight_message_faults USING (msg_offset)
GROUP BY msg_offset
