SELECT * EXCLUDE (kind) FROM {{payload_fields}} WHERE kind = 'timer'
