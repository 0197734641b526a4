-- Each flight response once, with whether it is usable and, if so, its flights.
SELECT *, if(usable, (doc -> '$.departures[*]') || (doc -> '$.arrivals[*]'), NULL) AS flights
FROM (
    SELECT *, coalesce(http_status < 400, false) AND doc IS NOT NULL
              AND coalesce(json_type(doc, '$.departures'), 'NULL') IN ('ARRAY', 'NULL')
              AND coalesce(json_type(doc, '$.arrivals'), 'NULL') IN ('ARRAY', 'NULL') AS usable
    FROM (
        SELECT DISTINCT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
        FROM flight_responses
    )
)
