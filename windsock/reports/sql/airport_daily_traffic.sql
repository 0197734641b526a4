SELECT iata_code, full_date,
       count(*) FILTER (outbound AND NOT cancelled) AS outbound_scheduled,
       count(*) FILTER (outbound AND cancelled) AS outbound_cancelled,
       count(*) FILTER (NOT outbound AND NOT cancelled) AS inbound_scheduled,
       count(*) FILTER (NOT outbound AND cancelled) AS inbound_cancelled,
       count(DISTINCT destination_iata) FILTER (outbound AND NOT cancelled) AS destinations
FROM (
    SELECT unnest([origin_iata, destination_iata]) AS iata_code, unnest([true, false]) AS outbound,
           full_date, destination_iata, status IS NOT DISTINCT FROM 'Canceled' AS cancelled
    FROM staged_flights
    WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL
)
GROUP BY ALL
