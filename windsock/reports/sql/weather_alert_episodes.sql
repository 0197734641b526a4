WITH marked AS (
    SELECT *, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER in_order)
              > 90 * 60 * 1e6 AS opens
    FROM raised_alerts
    WINDOW in_order AS (PARTITION BY city, alert_type ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city, alert_type ORDER BY event_timestamp)
              AS episode
    FROM marked
)
SELECT city, alert_type, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS alert_count, if(alert_type = 'frost', min(value), max(value)) AS peak_value
FROM numbered
GROUP BY city, alert_type, episode
