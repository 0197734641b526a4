SELECT * EXCLUDE (sent_at) FROM valid_readings
