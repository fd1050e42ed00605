-- Count, distinct values, most frequent value (earliest on ties), its frequency, first and last.
WITH f AS (SELECT action_time, count(*) AS n FROM action_log WHERE action_time IS NOT NULL GROUP BY ALL)
SELECT sum(n)::BIGINT AS count, count(*) AS unique,
       (SELECT action_time FROM f ORDER BY n DESC, action_time LIMIT 1) AS top,
       max(n) AS freq, min(action_time) AS first, max(action_time) AS last
FROM f
