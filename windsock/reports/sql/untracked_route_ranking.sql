SELECT *,
       [destination_iata, origin_iata]
           IN (SELECT [origin_iata, destination_iata] FROM tracked_routes) AS reverse_tracked,
       (rank() OVER (PARTITION BY origin_iata ORDER BY sightings DESC))::INTEGER AS rank_at_origin
FROM (
    SELECT origin_iata, destination_iata,
           count(*) AS sightings, count(DISTINCT nullif(airline, '')) AS airlines
    FROM board_flights ANTI JOIN tracked_routes USING (origin_iata, destination_iata)
    WHERE origin_iata <> '' AND destination_iata <> ''
    GROUP BY ALL
)
