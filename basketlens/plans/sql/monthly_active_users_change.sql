-- Month-over-month change in distinct active customers.
WITH m AS ({monthly_active_users})
SELECT m.action_month, m.users, p.users AS previous_users, m.users - p.users AS change,
       (m.users - p.users)::DOUBLE / p.users AS change_ratio
FROM m LEFT JOIN m p
  ON p.action_month = strftime(CAST(m.action_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
