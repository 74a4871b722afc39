SELECT DISTINCT * FROM usage_events
