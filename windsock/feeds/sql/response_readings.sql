-- Every reading in the usable weather responses of tracked cities.
SELECT response_id, endpoint, fetched_at, 0 AS entry_index, city, latitude, longitude,
       (doc ->> '$.current_weather.temperature')::DOUBLE AS temperature,
       (doc ->> '$.current_weather.windspeed')::DOUBLE AS windspeed,
       (doc ->> '$.current_weather.winddirection')::DOUBLE AS winddirection,
       (doc ->> '$.current_weather.weathercode')::INTEGER AS weathercode,
       fetched_at AS event_timestamp
FROM checked_weather_responses JOIN tracked_cities USING (city)
WHERE usable AND endpoint = 'current'
UNION ALL
SELECT response_id, endpoint, fetched_at, (place - 1)::INTEGER, city, latitude, longitude,
       temperature::DOUBLE, windspeed::DOUBLE, winddirection::DOUBLE, weathercode::INTEGER,
       CASE WHEN regexp_full_match(
           sent,
           '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?'
       ) THEN try_cast(
           sent[:16] || if(sent[17] = ':', '', ':00') || sent[17:] AS TIMESTAMPTZ
       ) END
FROM (
    SELECT response_id, endpoint, fetched_at, city, latitude, longitude,
           generate_subscripts(doc ->> '$.hourly.time[*]', 1) AS place,
           unnest(doc ->> '$.hourly.time[*]') AS sent,
           unnest(doc ->> '$.hourly.temperature_2m[*]') AS temperature,
           unnest(doc ->> '$.hourly.windspeed_10m[*]') AS windspeed,
           unnest(doc ->> '$.hourly.winddirection_10m[*]') AS winddirection,
           unnest(doc ->> '$.hourly.weathercode[*]') AS weathercode
    FROM checked_weather_responses JOIN tracked_cities USING (city)
    WHERE usable AND endpoint = 'archive'
)
WHERE place IS NOT NULL
