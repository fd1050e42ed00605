-- The ten most viewed brands; ties by brand.
WITH a AS (SELECT DISTINCT * FROM action_log WHERE type = 'PageView')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, brand) AS INTEGER) AS rank, brand, count(*) AS views
FROM a GROUP BY brand ORDER BY rank LIMIT 10
