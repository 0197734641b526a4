WITH fates AS (
    SELECT response_id, CASE
        WHEN coalesce(origin_iata, '') = '' OR coalesce(destination_iata, '') = '' THEN 'no end'
        WHEN [origin_iata, destination_iata]
             IN (SELECT [origin_iata, destination_iata] FROM tracked_routes) THEN 'kept'
        ELSE 'untracked'
    END AS fate
    FROM board_flights
)
SELECT queried_airport, fetched_at::DATE AS usage_date,
       count(DISTINCT response_id) AS calls,
       count(DISTINCT response_id) FILTER (usable) AS usable_calls,
       count(fate) AS units,
       count(*) FILTER (fate = 'no end') AS without_endpoint,
       count(*) FILTER (fate = 'untracked') AS untracked,
       count(*) FILTER (fate = 'kept') AS kept
FROM checked_boards LEFT JOIN fates USING (response_id)
GROUP BY ALL
