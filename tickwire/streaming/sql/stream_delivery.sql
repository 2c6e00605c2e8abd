SELECT report_id, transport, host, port, strlen(json) AS body_bytes, 1::BIGINT AS sends
FROM {{addressed_outbox}} WHERE transport IN ('http', 'tcp')
