SELECT response_id, entry_index, city, latitude, longitude,
       temperature, windspeed, winddirection, weathercode, event_timestamp
FROM response_readings
WHERE endpoint = 'archive' AND length(city) <= 50
  AND event_timestamp::DATE BETWEEN fetched_at::DATE - 7 AND fetched_at::DATE
