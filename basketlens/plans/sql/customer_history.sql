-- Versions of each customer's attributes, from one action to the next.
WITH a AS (SELECT DISTINCT * FROM action_log),
v AS (SELECT *, [gender, age_range::TEXT, customer_register_date::TEXT, customer_level::TEXT, city_level::TEXT] AS here,
        lag([gender, age_range::TEXT, customer_register_date::TEXT, customer_level::TEXT, city_level::TEXT]) OVER w AS before, row_number() OVER w AS n
      FROM a WINDOW w AS (PARTITION BY customer_id ORDER BY action_time, action_id)),
c AS (SELECT * FROM v WHERE n = 1 OR here IS DISTINCT FROM before)
SELECT customer_id, (row_number() OVER w)::INT AS version, gender, age_range, customer_register_date, customer_level, city_level,
  action_time AS valid_from, lead(action_time) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY action_time, action_id)
