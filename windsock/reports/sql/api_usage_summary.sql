SELECT * EXCLUDE (id, updated_at)
FROM api_usage_tracker
ORDER BY usage_date DESC, provider, endpoint
