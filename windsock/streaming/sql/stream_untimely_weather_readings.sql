-- For a first run, in which no reading finds its window closed.
SELECT *, if(event_timestamp < sent_at, 'overdue', 'premature') AS reason
FROM valid_readings
WHERE event_timestamp NOT BETWEEN sent_at - INTERVAL 2 HOUR AND sent_at + INTERVAL 5 MINUTE
