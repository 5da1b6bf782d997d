SELECT a.user_id, p.cate, p.shop_id
FROM actions a JOIN products p ON a.sku_id = p.sku_id
WHERE a.type = 2 AND a.action_time >= TIMESTAMP '2018-04-09' AND a.action_time < TIMESTAMP '2018-04-16'
