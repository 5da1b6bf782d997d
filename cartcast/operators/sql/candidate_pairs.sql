SELECT DISTINCT user_id, sku_id
FROM actions
WHERE action_time >= TIMESTAMP '2018-03-20' AND action_time < TIMESTAMP '2018-04-09'
