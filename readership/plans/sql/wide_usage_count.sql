SELECT count(*) AS rows FROM platform_usage_wide
