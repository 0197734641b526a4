SELECT *, (sum(request_count) OVER so_far)::BIGINT AS month_requests,
       (sum(unit_count) OVER so_far)::BIGINT AS month_units,
       100000 - month_units AS units_left, units_left < 0 AS over_cap
FROM (
    SELECT provider, usage_date,
           sum(request_count)::BIGINT AS request_count, sum(unit_count)::BIGINT AS unit_count
    FROM metered_usage
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY provider, date_trunc('month', usage_date) ORDER BY usage_date)
