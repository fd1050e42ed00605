-- One row per month with customers, conversion and change from the previous month.
SELECT u.action_month, u.users, c.views, c.orders, c.buyers, c.order_rate,
       u.change_ratio AS users_change_ratio, r.rate_change
FROM ({monthly_active_users_change}) u JOIN ({conversion_rate}) c USING (action_month)
JOIN ({conversion_rate_change}) r USING (action_month)
