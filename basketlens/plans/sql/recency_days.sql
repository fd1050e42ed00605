-- Days from the last view, cart add and order to 2018-05-01.
WITH a AS (SELECT DISTINCT *, CAST(action_time AS DATE) AS dt FROM action_log)
SELECT customer_id,
  datediff('day', max(dt) FILTER (WHERE type = 'PageView'), DATE '2018-05-01') AS pageview_days,
  datediff('day', max(dt) FILTER (WHERE type = 'SavedCart'), DATE '2018-05-01') AS savedcart_days,
  datediff('day', max(dt) FILTER (WHERE type = 'Order'), DATE '2018-05-01') AS order_days
FROM a GROUP BY customer_id
