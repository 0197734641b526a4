SELECT feed, response_id, place, fetched_at, http_status, CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status >= 400 THEN 'http_error'
    WHEN doc IS NULL THEN 'malformed'
    WHEN NOT usable THEN 'wrong_shape'
    ELSE 'untracked'
END AS reason
FROM (
    SELECT *, 'weather' AS feed, city AS place, city IN (SELECT city FROM tracked_cities) AS tracked
    FROM checked_weather_responses
    UNION ALL BY NAME
    SELECT *, 'flight' AS feed, queried_airport AS place,
           queried_airport IN (SELECT iata_code FROM tracked_airports) AS tracked
    FROM checked_boards
)
WHERE NOT (usable AND tracked)
