WITH span AS (
  SELECT * FROM actions WHERE action_time >= TIMESTAMP '2018-02-01' AND action_time < TIMESTAMP '2018-04-16'
), bought AS (
  SELECT row_number() OVER () AS purchase, user_id, sku_id, action_time FROM span WHERE type = 2
), earlier AS (
  SELECT b.purchase, t.module_id, rank() OVER (PARTITION BY b.purchase ORDER BY t.action_time DESC) AS age
  FROM bought b JOIN span t ON t.user_id = b.user_id AND t.sku_id = b.sku_id AND t.type <> 2
   AND t.action_time < b.action_time AND t.action_time >= b.action_time - INTERVAL 480 HOUR
), credits AS (
  SELECT module_id, 1e0 / count(*) OVER (PARTITION BY purchase) AS credit FROM earlier WHERE age = 1
), parts AS (
  SELECT module_id, 1 AS touches, 0e0 AS credit FROM span WHERE type <> 2
  UNION ALL SELECT module_id, 0, credit FROM credits
)
SELECT module_id, CAST(sum(touches) AS BIGINT) AS touches, sum(credit) AS purchases FROM parts GROUP BY module_id
