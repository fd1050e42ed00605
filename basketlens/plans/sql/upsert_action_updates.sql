-- Per action the latest delivery; an update wins a tie with the log.
WITH pooled AS (SELECT *, 0 AS src FROM action_log UNION ALL SELECT *, 1 AS src FROM action_updates)
SELECT * EXCLUDE (src) FROM pooled
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at DESC, src DESC) = 1
