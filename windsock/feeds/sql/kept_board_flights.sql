-- The flights on tracked routes, from the boards of tracked airports.
SELECT *
FROM board_flights SEMI JOIN tracked_routes USING (origin_iata, destination_iata)
WHERE origin_iata <> '' AND destination_iata <> ''
  AND queried_airport IN (SELECT iata_code FROM tracked_airports)
