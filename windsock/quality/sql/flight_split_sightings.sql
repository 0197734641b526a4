SELECT lone.id AS arrival_only_id, min(partner.id) AS partner_id, count(*) AS partner_count,
       arg_min(lone.status IS DISTINCT FROM partner.status, partner.id) AS status_differs
FROM flight_raw AS lone
JOIN flight_raw AS partner ON partner.scheduled_arrival = lone.scheduled_arrival
    AND coalesce(partner.airline, '') = coalesce(lone.airline, '')
    AND coalesce(partner.origin_iata, '') = coalesce(lone.origin_iata, '')
    AND coalesce(partner.destination_iata, '') = coalesce(lone.destination_iata, '')
WHERE lone.scheduled_departure IS NULL AND partner.scheduled_departure IS NOT NULL
GROUP BY lone.id
