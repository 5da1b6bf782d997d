WITH sc AS (
  SELECT sku_id, count_if(type = 1) AS c1, count_if(type = 2) AS c2, count_if(type = 3) AS c3,
         count_if(type = 4) AS c4, count_if(type = 5) AS c5
  FROM actions WHERE action_time >= TIMESTAMP '2018-03-01' AND action_time < TIMESTAMP '2018-04-09' GROUP BY sku_id
), t AS (
  SELECT p.cate, sum(c1) AS t1, sum(c2) AS t2, sum(c3) AS t3, sum(c4) AS t4, sum(c5) AS t5
  FROM sc JOIN products p ON sc.sku_id = p.sku_id WHERE p.cate IS NOT NULL GROUP BY p.cate
)
SELECT p.sku_id, p.cate,
       CAST(sc.c1 AS DOUBLE) / NULLIF(t.t1, 0) AS p1_c1_ratio,
       CAST(sc.c2 AS DOUBLE) / NULLIF(t.t2, 0) AS p2_c2_ratio,
       CAST(sc.c3 AS DOUBLE) / NULLIF(t.t3, 0) AS p3_c3_ratio,
       CAST(sc.c4 AS DOUBLE) / NULLIF(t.t4, 0) AS p4_c4_ratio,
       CAST(sc.c5 AS DOUBLE) / NULLIF(t.t5, 0) AS p5_c5_ratio
FROM products p LEFT JOIN sc ON p.sku_id = sc.sku_id LEFT JOIN t ON p.cate = t.cate
