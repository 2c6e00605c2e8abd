SELECT CASE WHEN status != 'accepted' THEN 'quarantine' WHEN received_at > ts + INTERVAL 60 SECOND THEN 'late'
            ELSE 'current' END AS destination,
       date_trunc('minute', ts) AS minute_start, count(*) AS updates, min(seq) AS first_seq, max(seq) AS last_seq
FROM {{checked_updates}}
GROUP BY ALL
