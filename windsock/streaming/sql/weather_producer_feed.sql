SELECT response_id, entry_index, city, latitude, longitude,
       temperature, windspeed, winddirection, weathercode, event_timestamp
FROM response_readings
