WITH pc AS (
  SELECT user_id, sku_id, count_if(type = 1) AS c1, count_if(type = 2) AS c2, count_if(type = 3) AS c3, count_if(type = 4) AS c4, count_if(type = 5) AS c5
  FROM actions WHERE action_time >= TIMESTAMP '2018-03-01' AND action_time < TIMESTAMP '2018-04-09' GROUP BY user_id, sku_id
), pcc AS (
  SELECT pc.*, p.cate FROM pc LEFT JOIN products p ON pc.sku_id = p.sku_id
), t AS (
  SELECT user_id, cate, sum(c1) AS t1, sum(c2) AS t2, sum(c3) AS t3, sum(c4) AS t4, sum(c5) AS t5
  FROM pcc WHERE cate IS NOT NULL GROUP BY user_id, cate
)
SELECT pcc.user_id, pcc.sku_id,
       CAST(c1 AS DOUBLE) / NULLIF(t1, 0) AS u1_c1_ratio,
       CAST(c2 AS DOUBLE) / NULLIF(t2, 0) AS u2_c2_ratio,
       CAST(c3 AS DOUBLE) / NULLIF(t3, 0) AS u3_c3_ratio,
       CAST(c4 AS DOUBLE) / NULLIF(t4, 0) AS u4_c4_ratio,
       CAST(c5 AS DOUBLE) / NULLIF(t5, 0) AS u5_c5_ratio
FROM pcc LEFT JOIN t ON pcc.user_id = t.user_id AND pcc.cate = t.cate
