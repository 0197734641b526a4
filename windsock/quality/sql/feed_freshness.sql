WITH landed AS (
    SELECT 'weather' AS feed, response_id, city AS place, fetched_at,
           coalesce(http_status < 400, false) AS ok
    FROM weather_responses
    UNION
    SELECT 'flight', response_id, queried_airport, fetched_at, coalesce(http_status < 400, false)
    FROM flight_responses
), made AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY feed) AS newest,
           max(fetched_at) FILTER (ok) OVER (PARTITION BY feed, place) AS succeeded_at
    FROM landed
), places AS (
    SELECT 'weather' AS feed, city AS place FROM tracked_cities
    UNION ALL
    SELECT 'flight', iata_code FROM tracked_airports
)
SELECT feed, place, count(ok) AS calls, count(*) FILTER (NOT ok) AS failed_calls,
       max(succeeded_at) AS last_success_at,
       count(*) FILTER (NOT ok AND coalesce(fetched_at > succeeded_at, true)) AS failures_since,
       max(epoch_us(newest) - epoch_us(succeeded_at)) // 1000000 AS seconds_behind
FROM places LEFT JOIN made USING (feed, place)
GROUP BY ALL
