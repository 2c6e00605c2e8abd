SELECT json AS line, strlen(json) + 1 AS line_bytes FROM (SELECT DISTINCT * FROM outbox)
