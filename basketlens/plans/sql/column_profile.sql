-- One row per log column: position, type, rows and non-null values.
SELECT * FROM (VALUES
  (1, 'customer_id', 'bigint'), (2, 'product_id', 'bigint'), (3, 'action_time', 'timestamp_ntz'),
  (4, 'action_id', 'bigint'), (5, 'type', 'string'), (6, 'age_range', 'int'), (7, 'gender', 'string'),
  (8, 'customer_register_date', 'timestamp_ntz'), (9, 'customer_level', 'int'), (10, 'city_level', 'int'),
  (11, 'brand', 'string'), (12, 'shop_id', 'bigint'), (13, 'category', 'string'),
  (14, 'product_market_date', 'timestamp_ntz'), (15, 'vender_id', 'bigint'), (16, 'fans_number', 'bigint'),
  (17, 'vip_number', 'bigint'), (18, 'shop_register_date', 'timestamp_ntz'), (19, 'shop_category', 'string'),
  (20, 'shop_score', 'double'), (21, 'received_at', 'timestamp_ntz')) AS t(position, column_name, data_type)
JOIN (UNPIVOT (SELECT count(*) AS row_count, count(customer_id) AS customer_id, count(product_id) AS product_id,
         count(action_time) AS action_time, count(action_id) AS action_id, count(type) AS type,
         count(age_range) AS age_range, count(gender) AS gender, count(customer_register_date) AS customer_register_date,
         count(customer_level) AS customer_level, count(city_level) AS city_level, count(brand) AS brand,
         count(shop_id) AS shop_id, count(category) AS category, count(product_market_date) AS product_market_date,
         count(vender_id) AS vender_id, count(fans_number) AS fans_number, count(vip_number) AS vip_number,
         count(shop_register_date) AS shop_register_date, count(shop_category) AS shop_category,
         count(shop_score) AS shop_score, count(received_at) AS received_at FROM action_log)
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null_count) USING (column_name)
