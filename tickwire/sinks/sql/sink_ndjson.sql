SELECT (report_ts AT TIME ZONE 'UTC')::DATE AS report_day, json AS line, strlen(json) + 1 AS line_bytes
FROM (SELECT DISTINCT * FROM outbox)
