WITH weather AS (
    SELECT count(*) AS readings, count(DISTINCT city) AS cities,
           count(DISTINCT (city, event_timestamp::DATE)) AS city_days,
           count(DISTINCT (city, date_trunc('hour', event_timestamp))) AS city_hours
    FROM weather_raw
), flights AS (
    SELECT count(*) AS flight_rows, count(DISTINCT (origin_iata, destination_iata)) AS routes,
           count(DISTINCT (
               flight_number, origin_iata, destination_iata,
               coalesce(scheduled_departure, scheduled_arrival)
           )) AS identities,
           count(DISTINCT (origin_iata, destination_iata, full_date, coalesce(airline, '')))
               FILTER (origin_iata || destination_iata IS NOT NULL) AS route_days
    FROM staged_flights
), codes AS (
    SELECT count(DISTINCT code) AS airports
    FROM (SELECT unnest([origin_iata, destination_iata]) AS code FROM flight_raw)
), calendar AS (
    SELECT count(*) AS dates
    FROM (SELECT event_timestamp::DATE FROM weather_raw UNION SELECT full_date FROM staged_flights)
), counters AS (
    SELECT count(*) AS counter_rows FROM api_usage_tracker
), counts AS (
    SELECT readings AS weather_raw, flight_rows AS flight_raw, counter_rows AS api_usage_tracker,
           0 AS weather_aggregates, 0 AS weather_alerts,
           city_hours AS v_hourly_weather_summary, city_days AS v_daily_climate_summary,
           cities AS v_latest_weather_by_city, cities AS v_city_benchmarks,
           identities AS v_latest_flight_status, routes AS v_flight_route_summary,
           counter_rows AS v_api_usage_summary,
           cities AS dim_city, airports AS dim_airport, dates AS dim_date,
           city_hours AS fact_weather_hourly, city_days AS fact_weather_daily,
           route_days AS fact_flight_daily
    FROM weather, flights, codes, calendar, counters
)
SELECT if(regexp_matches(object_name, '^(dim|fact)_'), 'warehouse', 'staging') AS schema_name,
       object_name, if(starts_with(object_name, 'v_'), 'view', 'table') AS object_kind, row_count
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME object_name VALUE row_count)
