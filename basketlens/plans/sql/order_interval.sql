-- Days between the latest and second-latest distinct order dates.
WITH a AS (SELECT DISTINCT * FROM action_log),
od AS (SELECT DISTINCT customer_id, CAST(action_time AS DATE) AS d FROM a WHERE type = 'Order'),
r AS (SELECT customer_id, d, row_number() OVER (PARTITION BY customer_id ORDER BY d DESC) AS rn FROM od)
SELECT c.customer_id, datediff('day', r2.d, r1.d) AS order_interval_days
FROM (SELECT DISTINCT customer_id FROM a) c
LEFT JOIN r r1 ON r1.customer_id = c.customer_id AND r1.rn = 1
LEFT JOIN r r2 ON r2.customer_id = c.customer_id AND r2.rn = 2
