SELECT id AS reading_id, city, alert_type,
       concat_ws(
           ' ', alert_type, 'in', city || ':', value,
           if(alert_type = 'frost', 'is at most', 'is at least'), threshold
       ) AS alert_message,
       value AS triggered_value, threshold::DOUBLE AS threshold_value, event_timestamp
FROM raised_alerts
