WITH fitted AS (
    SELECT app_id, executor_id, count(*) AS readings,
           CASE WHEN min(heap_usage) = max(heap_usage) THEN 0 ELSE regr_slope(heap_usage, x) END AS slope,
           regr_intercept(heap_usage, x) AS fitted_last
    FROM (SELECT *, (us - max(us) OVER (PARTITION BY app_id, executor_id)) / 1e6 AS x FROM {{heap_readings}})
    GROUP BY ALL HAVING readings >= 10 AND min(us) < max(us)
)
SELECT app_id, executor_id, readings, slope * 60 AS slope_per_minute, fitted_last,
       CASE WHEN fitted_last >= 1 THEN 0 WHEN slope > 0 THEN (1 - fitted_last) / slope END AS seconds_to_full
FROM fitted
