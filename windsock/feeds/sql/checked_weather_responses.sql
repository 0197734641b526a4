-- Each weather response once, with its body as JSON and whether it is usable.
SELECT *, coalesce(http_status < 400 AND CASE endpoint
    WHEN 'current' THEN list_bool_and([
        coalesce(json_type(doc, '$.current_weather.' || name), 'absent')
            IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        FOR name IN ['temperature', 'windspeed', 'winddirection', 'weathercode']
    ])
    WHEN 'archive' THEN json_type(doc, '$.hourly.time') = 'ARRAY'
        AND list_has_all(['VARCHAR'], json_type(doc, '$.hourly.time[*]'))
        AND list_bool_and([
            coalesce(json_type(doc, '$.hourly.' || name), 'absent') = 'ARRAY'
            AND json_array_length(doc, '$.hourly.' || name)
                >= json_array_length(doc, '$.hourly.time')
            FOR name IN ['temperature_2m', 'windspeed_10m', 'winddirection_10m', 'weathercode']
        ])
    END, false) AS usable
FROM (
    SELECT DISTINCT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
    FROM weather_responses
)
