-- Month-over-month change in view-to-order conversion.
WITH m AS ({conversion_rate})
SELECT m.action_month, m.order_rate, p.order_rate AS previous_rate, m.order_rate - p.order_rate AS rate_change
FROM m LEFT JOIN m p
  ON p.action_month = strftime(CAST(m.action_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
