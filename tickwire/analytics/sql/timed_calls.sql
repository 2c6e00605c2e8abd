FROM {{identified_updates}} WHERE kind = 'timer' AND long_value >= 0
