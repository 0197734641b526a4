-- One row per staged reading and default rule that it breaks.
SELECT id, city, event_timestamp, 'heat' AS alert_type, temperature AS value, 40.0 AS threshold
FROM weather_raw WHERE temperature >= 40
UNION ALL
SELECT id, city, event_timestamp, 'frost', temperature, 0.0
FROM weather_raw WHERE temperature <= 0
UNION ALL
SELECT id, city, event_timestamp, 'high_wind', windspeed, 60.0
FROM weather_raw WHERE windspeed >= 60
