SELECT DISTINCT user_id, sku_id, CAST(user_id AS VARCHAR) || '-' || CAST(sku_id AS VARCHAR) AS pair_key
FROM actions
WHERE action_time >= TIMESTAMP '2018-03-20' AND action_time < TIMESTAMP '2018-04-09'
