-- Each order with the steps since the customer's previous order of the product.
WITH a AS (SELECT DISTINCT * FROM action_log),
o AS (SELECT *, lag(action_time) OVER (PARTITION BY customer_id, product_id ORDER BY action_time, action_id) AS before
      FROM a WHERE type = 'Order')
SELECT o.action_id, o.customer_id, o.product_id, o.action_time AS ordered_at,
  count(*) FILTER (s.type = 'PageView') AS views, count(*) FILTER (s.type = 'SavedCart') AS savedcarts,
  min(s.action_time) AS started_at, date_diff('day', min(s.action_time)::DATE, o.action_time::DATE) AS days_to_order
FROM o LEFT JOIN a s ON s.customer_id = o.customer_id AND s.product_id = o.product_id AND s.type IN ('PageView', 'SavedCart')
  AND s.action_time <= o.action_time AND (o.before IS NULL OR s.action_time > o.before)
GROUP BY o.action_id, o.customer_id, o.product_id, o.action_time
