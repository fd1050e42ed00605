-- Orders in more than one category, in one, or no order.
WITH a AS (SELECT DISTINCT * FROM action_log)
SELECT customer_id,
  CASE WHEN count(DISTINCT category) FILTER (WHERE type = 'Order') > 1 THEN '是'
       WHEN count(DISTINCT category) FILTER (WHERE type = 'Order') = 1 THEN '否' ELSE '未购买' END AS order_single
FROM a GROUP BY customer_id
