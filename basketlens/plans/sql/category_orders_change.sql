-- Orders per category and month, with change from the previous month.
WITH a AS (SELECT DISTINCT * FROM action_log),
span AS (SELECT date_trunc('month', min(action_time)) AS lo, date_trunc('month', max(action_time)) AS hi FROM a),
months AS (SELECT strftime(g.m, '%Y-%m') AS action_month FROM span,
           LATERAL (SELECT unnest(generate_series(span.lo, span.hi, INTERVAL 1 MONTH)) AS m) g),
cats AS (SELECT DISTINCT category FROM a WHERE type = 'Order'),
n AS (SELECT category, strftime(action_time, '%Y-%m') AS action_month, count(*) AS n
      FROM a WHERE type = 'Order' GROUP BY ALL),
f AS (SELECT c.category, m.action_month, coalesce(n.n, 0) AS orders
      FROM cats c CROSS JOIN months m LEFT JOIN n USING (category, action_month)),
l AS (SELECT *, lag(orders) OVER (PARTITION BY category ORDER BY action_month) AS previous_orders FROM f)
SELECT category, action_month, orders, previous_orders, orders - previous_orders AS change,
       CASE WHEN previous_orders > 0 THEN (orders - previous_orders)::DOUBLE / previous_orders END AS change_ratio
FROM l
