WITH paths AS (
    SELECT *, string_split({{snake_cased_text}}, '.') AS segments
    FROM (SELECT *, rtrim(metric, '.') AS text FROM {{identified_updates}})
)
SELECT array_to_string(segments[:depth], '.') AS node, depth::INT AS depth, count(*) AS updates,
       count(DISTINCT (app_id, executor_id, kind, name)) AS series, count(DISTINCT (app_id, executor_id)) AS emitters,
       count(DISTINCT segments[depth + 1]) AS children
FROM (SELECT *, generate_subscripts(segments, 1) AS depth FROM paths)
GROUP BY ALL
