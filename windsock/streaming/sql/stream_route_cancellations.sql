SELECT origin_iata, destination_iata,
       count(*) AS total_flights,
       count(*) FILTER (status = 'Canceled') AS cancelled_flights,
       round((100 * cancelled_flights / total_flights)::DECIMAL(18, 11), 2)::DOUBLE
           AS cancellation_rate_pct
FROM (
    SELECT first(origin_iata ORDER BY msg_offset) AS origin_iata,
           first(destination_iata ORDER BY msg_offset) AS destination_iata,
           last(status ORDER BY msg_offset) AS status
    FROM valid_sightings
    GROUP BY dedup_key, if(dedup_key IS NULL, msg_offset, NULL)
)
GROUP BY origin_iata, destination_iata
