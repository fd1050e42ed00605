-- Count and share of valid shops per shop category.
WITH s AS ({shop_dimension})
SELECT shop_category, count(*) AS count, count(*)::DOUBLE / (SELECT count(*) FROM s) AS share
FROM s GROUP BY shop_category
