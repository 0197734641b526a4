SELECT city, temperature, windspeed, winddirection, weathercode, event_timestamp
FROM weather_raw
QUALIFY row_number() OVER (PARTITION BY city ORDER BY event_timestamp DESC, id DESC) = 1
ORDER BY city
