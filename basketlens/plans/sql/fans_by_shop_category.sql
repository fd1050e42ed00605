-- Mean followers per shop category, ranked from the lowest.
WITH s AS ({shop_dimension})
SELECT shop_category, avg(fans_number) AS mean_fans,
       CAST(row_number() OVER (ORDER BY avg(fans_number), shop_category) AS INTEGER) AS rank
FROM s GROUP BY shop_category
