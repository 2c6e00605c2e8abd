WITH RECURSIVE episodes AS (
    FROM {{heap_alerts}} LEFT JOIN {{current_registrations}} USING (app_id, executor_id)
), links AS (
    SELECT a.first_seq AS source, b.first_seq AS target
    FROM episodes a JOIN episodes b
      ON a.started_at <= b.ended_at + INTERVAL 60 SECOND AND b.started_at <= a.ended_at + INTERVAL 60 SECOND
    WHERE a.app_id = b.app_id OR a.host = b.host
), reach AS (
    SELECT first_seq, first_seq AS reached FROM episodes
    UNION
    SELECT first_seq, target FROM reach JOIN links ON reached = source
)
SELECT first_seq, app_id, executor_id, incident_id, count(*) OVER incident AS episodes,
       count(DISTINCT app_id) OVER incident AS applications, count(DISTINCT host) OVER incident AS hosts,
       min(started_at) OVER incident AS incident_start, max(ended_at) OVER incident AS incident_end
FROM episodes JOIN (SELECT first_seq, min(reached) AS incident_id FROM reach GROUP BY ALL) USING (first_seq)
WINDOW incident AS (PARTITION BY incident_id)
