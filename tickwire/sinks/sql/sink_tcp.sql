SELECT host, port, json AS line, strlen(json) + 1 AS line_bytes FROM {{addressed_outbox}} WHERE transport = 'tcp'
