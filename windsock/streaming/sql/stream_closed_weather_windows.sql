-- For a first run, in which no reading finds its window closed.
WITH timely AS (
    SELECT * FROM valid_readings
    WHERE event_timestamp BETWEEN sent_at - INTERVAL 2 HOUR AND sent_at + INTERVAL 5 MINUTE
), city_hours AS (
    SELECT city, date_trunc('hour', event_timestamp) AS hour, max(event_timestamp) AS newest
    FROM timely GROUP BY ALL
), city_clocks AS (
    SELECT max(least(newest, now())) FILTER (hour <= previous + INTERVAL 25 HOUR) AS reached
    FROM (SELECT *, lag(hour) OVER (PARTITION BY city ORDER BY hour) AS previous FROM city_hours)
    GROUP BY city
), feed_clock AS (
    SELECT list(reached ORDER BY reached DESC NULLS LAST)[least(count(*) // 2 + 1, 3)] AS reached
    FROM city_clocks
)
SELECT city, date_trunc('hour', event_timestamp) AS window_start,
       date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end,
       round(favg(temperature)::DECIMAL(18, 11), 2)::DOUBLE AS avg_temperature,
       max(windspeed) AS max_windspeed,
       mode(weathercode ORDER BY weathercode) AS dominant_weathercode,
       count(*) AS reading_count
FROM timely
WHERE window_end <= (SELECT reached - INTERVAL 125 MINUTE FROM feed_clock)
GROUP BY ALL
