-- One row per message of the flight topic and expected key, with the value as each type reads it.
SELECT msg_offset, sent_at, payload_bytes, place, name, kind, max_length, required, is_object,
       found, CASE WHEN found = 'VARCHAR' THEN raw END AS as_text,
       CASE WHEN regexp_full_match(raw, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                 AND isfinite(try_cast(raw AS DOUBLE))
            THEN try_cast(raw AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(
           raw,
           '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?'
       ) THEN try_cast(
           raw[:16] || if(raw[17] = ':', '', ':00') || raw[17:] AS TIMESTAMPTZ
       ) END AS as_time
FROM (
    SELECT *, doc IS NOT NULL AS is_object,
           json_type(doc, '$.' || name) AS found, doc ->> ('$.' || name) AS raw
    FROM (
        SELECT msg_offset, sent_at, octet_length(payload)::INTEGER AS payload_bytes,
               decode(payload, 'replace') AS text,
               if(encode(text) = payload AND try(json_type(text)) = 'OBJECT', text, NULL) AS doc
        FROM flight_messages
    ), (
        VALUES (1, 'flight_number', 'text', 20, false), (2, 'airline', 'text', 100, false),
               (3, 'origin_iata', 'text', 10, false), (4, 'destination_iata', 'text', 10, false),
               (5, 'scheduled_departure', 'time', NULL, false),
               (6, 'scheduled_arrival', 'time', NULL, false), (7, 'status', 'text', 30, false),
               (8, 'queried_airport', 'text', 10, true), (9, 'fetched_at', 'time', NULL, true)
    ) AS expected (place, name, kind, max_length, required)
)
