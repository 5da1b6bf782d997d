SELECT user_id, sku_id, action_time, module_id, type,
       CAST(type = 1 AS INTEGER) AS action_1, CAST(type = 2 AS INTEGER) AS action_2,
       CAST(type = 3 AS INTEGER) AS action_3, CAST(type = 4 AS INTEGER) AS action_4,
       CAST(type = 5 AS INTEGER) AS action_5
FROM actions
