SELECT msg_offset, violations = '' AS is_valid, violations
FROM (
    SELECT msg_offset, CASE WHEN NOT is_object THEN 'payload' ELSE coalesce(
        string_agg(name, ',' ORDER BY place) FILTER (CASE kind
            WHEN 'text' THEN as_text IS NULL
            WHEN 'time' THEN as_time IS NULL
            WHEN 'number' THEN as_number IS NULL
            ELSE as_number IS NULL OR as_number <> floor(as_number)
        END), ''
    ) END AS violations
    FROM weather_message_fields
    GROUP BY msg_offset, is_object
)
