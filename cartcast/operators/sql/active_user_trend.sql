WITH seen AS (
  SELECT DISTINCT CAST(action_time AS DATE) AS d, cate, user_id, type = 2 AS bought
  FROM actions JOIN products USING (sku_id) WHERE action_time IS NOT NULL
), days AS (
  SELECT CAST(range AS DATE) AS day FROM range(DATE '2018-02-01', DATE '2018-04-16', INTERVAL 1 DAY)
), grid AS (SELECT day, cate FROM days, (SELECT DISTINCT cate FROM products))
SELECT g.day, g.cate,
  COUNT(DISTINCT CASE WHEN d = g.day THEN user_id END) AS active_1d,
  COUNT(DISTINCT CASE WHEN d > g.day - 7 THEN user_id END) AS active_7d,
  COUNT(DISTINCT user_id) AS active_30d,
  COUNT(DISTINCT CASE WHEN bought AND d = g.day THEN user_id END) AS buyers_1d,
  COUNT(DISTINCT CASE WHEN bought AND d > g.day - 7 THEN user_id END) AS buyers_7d,
  COUNT(DISTINCT CASE WHEN bought THEN user_id END) AS buyers_30d
FROM grid g LEFT JOIN seen s ON s.cate = g.cate AND s.d <= g.day AND s.d > g.day - 30
GROUP BY g.day, g.cate
