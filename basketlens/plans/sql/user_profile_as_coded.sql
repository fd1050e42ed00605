-- The profile with the original script's recency, order interval and flags.
SELECT customer_id,
  pageview_hour_bin_max, savedcart_hour_bin_max, order_hour_bin_max,
  pageview_category_max, savedcart_category_max, order_category_max,
  count_7_order, count_7_savedcart, count_15_order, count_15_savedcart,
  count_7_active, count_15_active,
  pageview_days, savedcart_days, order_days,
  order_interval_days,
  pageview_not_order, savedcart_not_order,
  order_again, order_single
FROM ({peak_day_part}) JOIN ({favorite_category}) USING (customer_id)
  JOIN ({trailing_counts}) USING (customer_id)
  JOIN ({active_days}) USING (customer_id)
  JOIN ({recency_days_as_coded}) USING (customer_id)
  JOIN ({order_interval_as_coded}) USING (customer_id)
  JOIN ({unconverted_flags_as_coded}) USING (customer_id)
  JOIN ({repurchase_label}) USING (customer_id)
  JOIN ({category_variety_label}) USING (customer_id)
