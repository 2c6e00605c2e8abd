-- Each update once, with its completed ids, its status and its number of copies.
WITH counted AS (
    SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts, received_at AT TIME ZONE 'UTC' AS received_at), count(*) AS copies,
           app_id IS NULL OR executor_id IS NULL AS lacks_id, string_split(name, '.') AS parts
    FROM observations GROUP BY ALL
), completed AS (
    SELECT * EXCLUDE (lacks_id, parts) REPLACE (
               CASE WHEN NOT lacks_id THEN app_id WHEN len(parts) > 2 THEN parts[1] END AS app_id,
               CASE WHEN NOT lacks_id THEN executor_id WHEN len(parts) > 2 THEN parts[2] END AS executor_id),
           lacks_id AND len(parts) > 2 AS ids_from_name
    FROM counted
)
SELECT *, epoch_us(ts) AS us,
       CASE WHEN kind NOT IN ('gauge', 'counter', 'histogram', 'meter', 'timer') THEN 'unknown_kind'
            WHEN app_id IS NULL THEN 'no_identity'
            WHEN kind != 'gauge' AND long_value IS NULL THEN 'no_value'
            WHEN kind = 'timer' AND long_value < 0 THEN 'negative_duration'
            ELSE 'accepted' END AS status
FROM completed
