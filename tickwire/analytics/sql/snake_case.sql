SELECT text AS segment, {{snake_cased_text}} AS snake_key, count(*) OVER (PARTITION BY snake_key) AS spellings
FROM (SELECT DISTINCT unnest(string_split(metric, '.')) AS text FROM {{identified_updates}})
