SELECT user_id, sku_id,
       CAST(count_if(type = 1) AS BIGINT) AS action_1, CAST(count_if(type = 2) AS BIGINT) AS action_2,
       CAST(count_if(type = 3) AS BIGINT) AS action_3, CAST(count_if(type = 4) AS BIGINT) AS action_4,
       CAST(count_if(type = 5) AS BIGINT) AS action_5
FROM actions
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND action_time IS NOT NULL AND type BETWEEN 1 AND 5
GROUP BY user_id, sku_id
