WITH updates AS (SELECT *, date_trunc('minute', ts) AS minute_start FROM {{identified_updates}}), alive AS (
    SELECT app_id, executor_id,
           unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM updates GROUP BY app_id, executor_id
)
SELECT host, minute_start, count(DISTINCT (app_id, executor_id)) AS emitters, count(DISTINCT app_id) AS applications,
       count(seq) AS updates,
       coalesce(sum(long_value) FILTER (kind = 'meter' AND prefixed AND metric = 'ShuffleIO.bytesFetched'), 0)::BIGINT
           AS bytes_fetched
FROM alive
JOIN {{current_registrations}} USING (app_id, executor_id)
LEFT JOIN updates USING (app_id, executor_id, minute_start)
WHERE host IS NOT NULL
GROUP BY ALL
