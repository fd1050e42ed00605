-- More than one order, exactly one, or none.
WITH a AS (SELECT DISTINCT * FROM action_log)
SELECT customer_id,
  CASE WHEN count(*) FILTER (WHERE type = 'Order') > 1 THEN '是'
       WHEN count(*) FILTER (WHERE type = 'Order') = 1 THEN '否' ELSE '未购买' END AS order_again
FROM a GROUP BY customer_id
