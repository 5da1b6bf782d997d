SELECT user_id, sku_id, action_time, module_id, type
FROM actions
WHERE action_time >= TIMESTAMP '2018-03-01' AND action_time < TIMESTAMP '2018-04-09'
