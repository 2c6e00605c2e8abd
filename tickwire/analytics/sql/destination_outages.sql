WITH ordered AS (
    SELECT *, lead(attempted_at) OVER destination AS next_at, row_number() OVER destination AS position
    FROM {{judged_attempts}} WINDOW destination AS (PARTITION BY url ORDER BY attempted_at, attempt_id)
), failed AS (
    SELECT *, position - row_number() OVER (PARTITION BY url ORDER BY position) AS run FROM ordered WHERE NOT succeeded
)
SELECT url, min(attempted_at) AS starts_at, arg_max_null(next_at, position) AS ends_at, count(*) AS failures,
       count(DISTINCT report_id) AS reports
FROM failed GROUP BY url, run HAVING failures >= 3
