-- The staged flights after all valid sightings have been applied in order.
SELECT dedup_key, flight_number, airline, origin_iata, destination_iata,
       scheduled_departure, scheduled_arrival,
       if(last_fetch IS NULL, status, last_status) AS status,
       queried_airport, coalesce(last_fetch, fetched_at) AS fetched_at
FROM (SELECT * FROM staged_flights UNION ALL BY NAME SELECT * FROM valid_sightings)
LEFT JOIN (
    SELECT dedup_key, last(status ORDER BY msg_offset) AS last_status,
           last(fetched_at ORDER BY msg_offset) AS last_fetch
    FROM valid_sightings
    GROUP BY dedup_key
) USING (dedup_key)
QUALIFY id IS NOT NULL OR dedup_key IS NULL
     OR row_number() OVER (PARTITION BY dedup_key ORDER BY msg_offset NULLS FIRST) = 1
