WITH RECURSIVE used AS (
    SELECT * FROM flight_raw WHERE origin_iata <> '' AND destination_iata <> ''
), flown AS (
    SELECT DISTINCT origin_iata, destination_iata FROM used WHERE status IS DISTINCT FROM 'Canceled'
), airports AS (
    SELECT DISTINCT unnest([origin_iata, destination_iata]) AS iata_code FROM used
), hub AS (
    SELECT origin_iata FROM used GROUP BY ALL ORDER BY count(*) DESC, origin_iata LIMIT 1
), walks (iata_code, legs, previous_iata) AS (
    SELECT origin_iata, 0, NULL::VARCHAR FROM hub
    UNION
    SELECT destination_iata, legs + 1, origin_iata
    FROM walks JOIN flown ON origin_iata = iata_code
    WHERE legs < (SELECT count(*) FROM airports)
)
SELECT iata_code, (SELECT origin_iata FROM hub) AS hub_iata, legs, previous_iata
FROM airports LEFT JOIN walks USING (iata_code)
QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY legs, previous_iata) = 1
