SELECT target_table, key_text, count(*) AS candidate_rows
FROM (
    SELECT 'dim_city' AS target_table, city AS key_text
    FROM weather_raw
    GROUP BY city, latitude, longitude
    UNION ALL
    SELECT 'flight_raw', dedup_key FROM staged_flights
    UNION ALL
    SELECT 'flight_raw', dedup_key FROM valid_sightings
    UNION ALL
    SELECT 'fact_flight_daily',
           concat_ws('|', origin_iata, destination_iata, full_date, coalesce(airline, ''))
    FROM staged_flights
    WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL
    GROUP BY origin_iata, destination_iata, full_date, airline
)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
