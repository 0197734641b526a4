-- The first fault of each invalid message on the flight topic.
SELECT msg_offset, sent_at, payload_bytes,
       ['malformed', 'missing_key', 'null_required', 'bad_text', 'bad_time', 'bad_number'][fault]
           AS reason,
       CASE WHEN is_object THEN name END AS field_name
FROM (
    SELECT *, CASE
        WHEN NOT is_object THEN 1
        WHEN found IS NULL THEN 2
        WHEN found = 'NULL' THEN if(required, 3, NULL)
        WHEN kind = 'text' AND NOT coalesce(length(as_text) <= max_length, false) THEN 4
        WHEN kind = 'time' AND as_time IS NULL THEN 5
    END AS fault
    FROM flight_message_fields
)
WHERE fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY fault, place) = 1
