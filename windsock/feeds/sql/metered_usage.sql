-- The stored usage counters with the usable boards added.
SELECT provider, endpoint, usage_date,
       sum(request_count)::BIGINT AS request_count, sum(unit_count)::BIGINT AS unit_count
FROM (
    SELECT provider, endpoint, usage_date, request_count, unit_count FROM api_usage_tracker
    UNION ALL
    SELECT provider, endpoint, fetched_at::DATE, 1, len(flights) FROM checked_boards WHERE usable
)
GROUP BY ALL
