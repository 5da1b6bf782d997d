WITH pc AS (
  SELECT user_id, sku_id, count_if(type = 1) AS c1, count_if(type = 2) AS c2, count_if(type = 3) AS c3, count_if(type = 4) AS c4, count_if(type = 5) AS c5
  FROM actions WHERE action_time >= TIMESTAMP '2018-03-01' AND action_time < TIMESTAMP '2018-04-09' GROUP BY user_id, sku_id
), t AS (
  SELECT sku_id, sum(c1) AS t1, sum(c2) AS t2, sum(c3) AS t3, sum(c4) AS t4, sum(c5) AS t5 FROM pc GROUP BY sku_id
)
SELECT pc.user_id, pc.sku_id,
       CAST(c1 AS DOUBLE) / NULLIF(t1, 0) AS u1_p1_ratio,
       CAST(c2 AS DOUBLE) / NULLIF(t2, 0) AS u2_p2_ratio,
       CAST(c3 AS DOUBLE) / NULLIF(t3, 0) AS u3_p3_ratio,
       CAST(c4 AS DOUBLE) / NULLIF(t4, 0) AS u4_p4_ratio,
       CAST(c5 AS DOUBLE) / NULLIF(t5, 0) AS u5_p5_ratio
FROM pc JOIN t ON pc.sku_id = t.sku_id
