SELECT city, msg_offset, temperature, windspeed, winddirection, weathercode, event_timestamp,
       count(*) OVER (PARTITION BY city) AS messages_seen
FROM valid_readings
QUALIFY row_number() OVER (PARTITION BY city ORDER BY event_timestamp DESC, msg_offset DESC) = 1
