SELECT * FROM metered_usage
