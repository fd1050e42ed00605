-- The five most recent actions.
SELECT DISTINCT action_id, customer_id, action_time, type, category FROM action_log
ORDER BY action_time DESC, action_id DESC LIMIT 5
