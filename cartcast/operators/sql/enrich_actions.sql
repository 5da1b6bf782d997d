SELECT a.user_id, a.sku_id, a.action_time, a.module_id, a.type, p.brand, p.shop_id, p.cate
FROM actions a LEFT JOIN products p ON a.sku_id = p.sku_id
