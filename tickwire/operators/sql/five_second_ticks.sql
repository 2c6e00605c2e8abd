-- Every tick in the life of each emitter of `updates`, in epoch microseconds.
SELECT app_id, executor_id, unnest(generate_series(min(us) // 5000000 + 1, max(us) // 5000000 + 1)) * 5000000 AS tick
FROM updates
GROUP BY app_id, executor_id
