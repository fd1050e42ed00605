-- Day-over-day change in customers per behaviour, flagging falls of half or more.
WITH span AS (SELECT min(CAST(action_time AS DATE)) AS lo, max(CAST(action_time AS DATE)) AS hi FROM action_log),
days AS (SELECT CAST(g.d AS DATE) AS action_date FROM span,
         LATERAL (SELECT unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS d) g),
types AS (SELECT unnest(['PageView', 'SavedCart', 'Order', 'Follow', 'Comment']) AS type),
u AS (SELECT CAST(action_time AS DATE) AS action_date, type, count(DISTINCT customer_id) AS users
      FROM action_log GROUP BY ALL),
f AS (SELECT d.action_date, t.type, coalesce(u.users, 0) AS users
      FROM days d CROSS JOIN types t LEFT JOIN u USING (action_date, type)),
l AS (SELECT *, lag(users) OVER (PARTITION BY type ORDER BY action_date) AS previous_users FROM f)
SELECT action_date, type, users, previous_users,
  CASE WHEN previous_users > 0 THEN (users - previous_users)::DOUBLE / previous_users END AS change_ratio,
  coalesce(CASE WHEN previous_users > 0 THEN (users - previous_users)::DOUBLE / previous_users END <= -0.5, false) AS dropped
FROM l
