SELECT DISTINCT * REPLACE (attempted_at AT TIME ZONE 'UTC' AS attempted_at),
       error IS NULL AND (status IS NULL OR status BETWEEN 200 AND 299) AS succeeded
FROM send_attempts
