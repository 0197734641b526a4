-- The valid messages on the weather topic, as typed rows.
SELECT msg_offset, sent_at,
       max(as_text) FILTER (name = 'city') AS city,
       max(as_number) FILTER (name = 'latitude') AS latitude,
       max(as_number) FILTER (name = 'longitude') AS longitude,
       max(as_number) FILTER (name = 'temperature') AS temperature,
       max(as_number) FILTER (name = 'windspeed') AS windspeed,
       max(as_number) FILTER (name = 'winddirection') AS winddirection,
       max(as_number) FILTER (name = 'weathercode')::INTEGER AS weathercode,
       max(as_time) FILTER (name = 'timestamp') AS event_timestamp
FROM weather_message_fields ANTI JOIN weather_message_faults USING (msg_offset)
GROUP BY ALL
