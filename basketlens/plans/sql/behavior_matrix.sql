-- Action counts per customer and product, one column per behaviour.
WITH a AS (SELECT DISTINCT * FROM action_log)
SELECT customer_id, product_id,
  count(*) FILTER (WHERE type = 'PageView') AS pageview,
  count(*) FILTER (WHERE type = 'SavedCart') AS savedcart,
  count(*) FILTER (WHERE type = 'Order') AS order_count,
  count(*) FILTER (WHERE type = 'Follow') AS follow,
  count(*) FILTER (WHERE type = 'Comment') AS comment
FROM a GROUP BY customer_id, product_id
