-- Distinct shop attribute tuples with a score above 0.
SELECT DISTINCT shop_id, vender_id, fans_number, vip_number, shop_register_date, shop_category, shop_score
FROM action_log WHERE shop_score > 0
