-- include: daily_fragment
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, category_id) AS INTEGER) AS rank, category_id, net_revenue
FROM (SELECT category_id, CAST(sum(net_revenue) AS DECIMAL(18,4)) AS net_revenue FROM daily
      WHERE summary_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY category_id)
QUALIFY rank <= 20
