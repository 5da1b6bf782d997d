WITH c AS (
  SELECT DISTINCT user_id, sku_id FROM actions
  WHERE action_time >= TIMESTAMP '2018-03-20' AND action_time < TIMESTAMP '2018-04-09'
)
SELECT c.user_id, c.sku_id,
       CAST(coalesce(p.brand, 0) AS BIGINT) AS brand, CAST(coalesce(p.shop_id, 0) AS BIGINT) AS shop_id,
       CAST(coalesce(p.cate, 0) AS BIGINT) AS cate,
       CAST(coalesce(u.age, 0) AS INTEGER) AS age, CAST(coalesce(u.sex, 0) AS INTEGER) AS sex,
       CAST(coalesce(u.user_lv_cd, 0) AS INTEGER) AS user_lv_cd, CAST(coalesce(u.city_level, 0) AS INTEGER) AS city_level,
       CAST(coalesce(u.province, 0) AS INTEGER) AS province, CAST(coalesce(u.city, 0) AS INTEGER) AS city,
       CAST(coalesce(u.county, 0) AS INTEGER) AS county
FROM c LEFT JOIN products p ON c.sku_id = p.sku_id LEFT JOIN users u ON c.user_id = u.user_id
