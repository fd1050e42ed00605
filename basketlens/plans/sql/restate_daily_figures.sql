-- Daily figures before and after later deliveries, where they differ.
WITH b AS (SELECT action_time::DATE AS action_date, type, count(DISTINCT action_id) AS actions, count(DISTINCT customer_id) AS users
           FROM action_log GROUP BY ALL),
a AS (SELECT action_time::DATE AS action_date, type, count(DISTINCT action_id) AS actions, count(DISTINCT customer_id) AS users
      FROM ({upsert_action_updates}) GROUP BY ALL)
SELECT action_date, type, coalesce(b.actions, 0) AS actions_before, coalesce(a.actions, 0) AS actions_after,
  coalesce(b.users, 0) AS users_before, coalesce(a.users, 0) AS users_after
FROM b FULL JOIN a USING (action_date, type)
WHERE (actions_before, users_before) <> (actions_after, users_after)
