-- The first of five rules that a customer's labels meet.
SELECT customer_id,
  CASE WHEN count_15_active IS NULL THEN 'inactive'
       WHEN order_again = '未购买' THEN 'prospect'
       WHEN count_15_order IS NULL THEN 'lapsing'
       WHEN order_again = '否' THEN 'new_buyer'
       ELSE 'loyal' END AS segment,
  order_days, order_again, count_15_order, count_15_active
FROM ({user_profile})
