SELECT dedup_key, count(*) AS sightings, count(DISTINCT flight_number) AS number_count,
       string_agg(DISTINCT flight_number, ',' ORDER BY flight_number) AS flight_numbers,
       first(flight_number ORDER BY msg_offset) AS kept_number
FROM valid_sightings
WHERE dedup_key IS NOT NULL
GROUP BY dedup_key
HAVING number_count > 1
