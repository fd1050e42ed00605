-- Whether some product was viewed (carted) by the customer and never ordered by them.
WITH a AS (SELECT DISTINCT * FROM action_log)
SELECT c.customer_id,
  CASE WHEN EXISTS (SELECT 1 FROM a s WHERE s.customer_id = c.customer_id AND s.type = 'PageView'
        AND NOT EXISTS (SELECT 1 FROM a o WHERE o.customer_id = s.customer_id
                        AND o.product_id = s.product_id AND o.type = 'Order'))
       THEN '是' ELSE '否' END AS pageview_not_order,
  CASE WHEN EXISTS (SELECT 1 FROM a s WHERE s.customer_id = c.customer_id AND s.type = 'SavedCart'
        AND NOT EXISTS (SELECT 1 FROM a o WHERE o.customer_id = s.customer_id
                        AND o.product_id = s.product_id AND o.type = 'Order'))
       THEN '是' ELSE '否' END AS savedcart_not_order
FROM (SELECT DISTINCT customer_id FROM a) c
