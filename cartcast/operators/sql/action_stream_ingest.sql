SELECT user_id, sku_id, action_time, module_id, type, CAST(action_time AS DATE) AS action_date
FROM actions
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND action_time IS NOT NULL AND type BETWEEN 1 AND 5
