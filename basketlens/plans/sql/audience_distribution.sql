-- Count and share of each value of four customer attributes.
WITH u AS ({user_dimension}),
v AS (SELECT 'gender' AS attribute, gender AS value FROM u
      UNION ALL SELECT 'age_range', CAST(age_range AS VARCHAR) FROM u
      UNION ALL SELECT 'customer_level', CAST(customer_level AS VARCHAR) FROM u
      UNION ALL SELECT 'city_level', CAST(city_level AS VARCHAR) FROM u),
c AS (SELECT attribute, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT attribute, value, count, count::DOUBLE / sum(count) OVER (PARTITION BY attribute) AS share FROM c
