-- The ten most viewed categories; ties by category.
WITH a AS (SELECT DISTINCT * FROM action_log WHERE type = 'PageView')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank, category, count(*) AS views
FROM a GROUP BY category ORDER BY rank LIMIT 10
