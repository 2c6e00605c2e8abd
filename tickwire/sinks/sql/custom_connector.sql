SELECT 'supplied' AS run_name, sha256(json) AS digest, strlen(json) AS body_bytes FROM (SELECT DISTINCT * FROM outbox)
