SELECT report_id, url, transport,
       CASE WHEN transport = 'none' THEN 'disabled' WHEN still_down THEN 'failed' ELSE 'sent' END AS outcome,
       CASE WHEN NOT configured THEN 'no_settings' WHEN transport = 'none' THEN 'bad_url'
            WHEN still_down THEN 'io_error' END AS reason
FROM (SELECT * REPLACE (coalesce(transport, 'none') AS transport),
             url IN (SELECT url FROM outages WHERE ends_at IS NULL) AS still_down
      FROM {{addressed_outbox}})
WHERE transport = 'none' OR down
