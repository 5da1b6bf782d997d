SELECT user_id, sku_id, action_time, type,
       exp(-CAST((epoch_us(TIMESTAMP '2018-04-09') - epoch_us(action_time)) // 86400000000 AS DOUBLE)) AS weight
FROM actions
WHERE action_time >= TIMESTAMP '2018-03-01' AND action_time < TIMESTAMP '2018-04-09'
