WITH delays AS (
    SELECT *, (epoch_us(received_at) - us) / 1e6 AS delay,
           max(us) OVER (PARTITION BY app_id, executor_id ORDER BY epoch_us(received_at)
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > us AS overtaken
    FROM {{identified_updates}}
)
SELECT app_id, executor_id, count(*) AS updates, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 5) AS over_5s, count(*) FILTER (delay > 60) AS over_60s,
       count(*) FILTER (delay > 3600) AS over_1h, count(*) FILTER (overtaken) AS out_of_order,
       list_sort(list(delay))[count(*) // 2 + 1] AS median_delay,
       list_sort(list(delay))[99 * count(*) // 100 + 1] AS p99_delay, max(delay) AS max_delay
FROM delays GROUP BY app_id, executor_id
