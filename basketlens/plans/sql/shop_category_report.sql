-- Per shop category: shops, share, mean followers, members and score.
WITH s AS ({shop_dimension})
SELECT shop_category, count(*) AS shops, count(*)::DOUBLE / (SELECT count(*) FROM s) AS share,
       avg(fans_number) AS mean_fans, avg(vip_number) AS mean_vip, avg(shop_score) AS mean_score
FROM s GROUP BY shop_category
