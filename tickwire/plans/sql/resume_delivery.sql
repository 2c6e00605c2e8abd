WITH history AS (
    SELECT report_id, bool_or(succeeded) OVER report AS delivered, count(*) OVER report AS attempts,
           attempted_at AS last_attempt_at, status AS last_status, error AS last_error
    FROM {{judged_attempts}}
    WINDOW report AS (PARTITION BY report_id)
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY attempted_at DESC, attempt_id DESC) = 1
)
SELECT report_id, url, transport, coalesce(attempts, 0) AS earlier_attempts, last_attempt_at, last_status, last_error
FROM {{addressed_outbox}} LEFT JOIN history USING (report_id)
WHERE transport IN ('http', 'tcp') AND delivered IS NOT TRUE
