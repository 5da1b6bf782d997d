SELECT CAST(count(*) AS BIGINT) AS action_rows,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS distinct_users,
       CAST(count(DISTINCT CASE WHEN p.cate IS NOT NULL THEN (a.user_id, p.cate) END) AS BIGINT) AS distinct_user_cates
FROM actions a LEFT JOIN products p ON a.sku_id = p.sku_id
WHERE a.type = 2 AND a.action_time >= TIMESTAMP '2018-04-09' AND a.action_time < TIMESTAMP '2018-04-16'
