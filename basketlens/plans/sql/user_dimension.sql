-- Distinct customer attribute tuples.
SELECT DISTINCT gender, customer_id, age_range, customer_register_date, customer_level, city_level FROM action_log
