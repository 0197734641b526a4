SELECT flight.id AS flight_id, alert_type, origin_iata, city, scheduled_departure,
       count(*) AS alert_count, min(event_timestamp) AS first_alert_at
FROM flight_raw AS flight
JOIN tracked_airports ON iata_code = origin_iata
JOIN raised_alerts USING (city)
WHERE event_timestamp >= date_trunc('hour', scheduled_departure) - INTERVAL 1 HOUR
  AND event_timestamp < date_trunc('hour', scheduled_departure) + INTERVAL 1 HOUR
GROUP BY ALL
