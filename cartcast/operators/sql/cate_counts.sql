SELECT p.cate,
       CAST(count_if(type = 1) AS BIGINT) AS action_1, CAST(count_if(type = 2) AS BIGINT) AS action_2,
       CAST(count_if(type = 3) AS BIGINT) AS action_3, CAST(count_if(type = 4) AS BIGINT) AS action_4,
       CAST(count_if(type = 5) AS BIGINT) AS action_5
FROM actions a JOIN products p ON a.sku_id = p.sku_id
WHERE a.action_time >= TIMESTAMP '2018-03-01' AND a.action_time < TIMESTAMP '2018-04-09' AND p.cate IS NOT NULL
GROUP BY p.cate
