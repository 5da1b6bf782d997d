SELECT p.cate,
       CAST(count_if(a.type = 1 AND a.action_time >= TIMESTAMP '2018-03-01') AS BIGINT) AS cate_a1_all,
       CAST(count_if(a.type = 2 AND a.action_time >= TIMESTAMP '2018-03-01') AS BIGINT) AS cate_a2_all,
       CAST(count_if(a.type = 3 AND a.action_time >= TIMESTAMP '2018-03-01') AS BIGINT) AS cate_a3_all,
       CAST(count_if(a.type = 4 AND a.action_time >= TIMESTAMP '2018-03-01') AS BIGINT) AS cate_a4_all,
       CAST(count_if(a.type = 5 AND a.action_time >= TIMESTAMP '2018-03-01') AS BIGINT) AS cate_a5_all,
       CAST(count_if(a.type = 1 AND a.action_time >= TIMESTAMP '2018-04-08') AS BIGINT) AS cate_a1_1d,
       CAST(count_if(a.type = 2 AND a.action_time >= TIMESTAMP '2018-04-08') AS BIGINT) AS cate_a2_1d,
       CAST(count_if(a.type = 3 AND a.action_time >= TIMESTAMP '2018-04-08') AS BIGINT) AS cate_a3_1d,
       CAST(count_if(a.type = 4 AND a.action_time >= TIMESTAMP '2018-04-08') AS BIGINT) AS cate_a4_1d,
       CAST(count_if(a.type = 5 AND a.action_time >= TIMESTAMP '2018-04-08') AS BIGINT) AS cate_a5_1d,
       CAST(count_if(a.type = 1 AND a.action_time >= TIMESTAMP '2018-04-07') AS BIGINT) AS cate_a1_2d,
       CAST(count_if(a.type = 2 AND a.action_time >= TIMESTAMP '2018-04-07') AS BIGINT) AS cate_a2_2d,
       CAST(count_if(a.type = 3 AND a.action_time >= TIMESTAMP '2018-04-07') AS BIGINT) AS cate_a3_2d,
       CAST(count_if(a.type = 4 AND a.action_time >= TIMESTAMP '2018-04-07') AS BIGINT) AS cate_a4_2d,
       CAST(count_if(a.type = 5 AND a.action_time >= TIMESTAMP '2018-04-07') AS BIGINT) AS cate_a5_2d,
       CAST(count_if(a.type = 1 AND a.action_time >= TIMESTAMP '2018-04-06') AS BIGINT) AS cate_a1_3d,
       CAST(count_if(a.type = 2 AND a.action_time >= TIMESTAMP '2018-04-06') AS BIGINT) AS cate_a2_3d,
       CAST(count_if(a.type = 3 AND a.action_time >= TIMESTAMP '2018-04-06') AS BIGINT) AS cate_a3_3d,
       CAST(count_if(a.type = 4 AND a.action_time >= TIMESTAMP '2018-04-06') AS BIGINT) AS cate_a4_3d,
       CAST(count_if(a.type = 5 AND a.action_time >= TIMESTAMP '2018-04-06') AS BIGINT) AS cate_a5_3d,
       CAST(count_if(a.type = 1 AND a.action_time >= TIMESTAMP '2018-04-02') AS BIGINT) AS cate_a1_7d,
       CAST(count_if(a.type = 2 AND a.action_time >= TIMESTAMP '2018-04-02') AS BIGINT) AS cate_a2_7d,
       CAST(count_if(a.type = 3 AND a.action_time >= TIMESTAMP '2018-04-02') AS BIGINT) AS cate_a3_7d,
       CAST(count_if(a.type = 4 AND a.action_time >= TIMESTAMP '2018-04-02') AS BIGINT) AS cate_a4_7d,
       CAST(count_if(a.type = 5 AND a.action_time >= TIMESTAMP '2018-04-02') AS BIGINT) AS cate_a5_7d,
       CAST(count_if(a.type = 1 AND a.action_time >= TIMESTAMP '2018-03-30') AS BIGINT) AS cate_a1_10d,
       CAST(count_if(a.type = 2 AND a.action_time >= TIMESTAMP '2018-03-30') AS BIGINT) AS cate_a2_10d,
       CAST(count_if(a.type = 3 AND a.action_time >= TIMESTAMP '2018-03-30') AS BIGINT) AS cate_a3_10d,
       CAST(count_if(a.type = 4 AND a.action_time >= TIMESTAMP '2018-03-30') AS BIGINT) AS cate_a4_10d,
       CAST(count_if(a.type = 5 AND a.action_time >= TIMESTAMP '2018-03-30') AS BIGINT) AS cate_a5_10d,
       CAST(count_if(a.type = 1 AND a.action_time >= TIMESTAMP '2018-03-20') AS BIGINT) AS cate_a1_20d,
       CAST(count_if(a.type = 2 AND a.action_time >= TIMESTAMP '2018-03-20') AS BIGINT) AS cate_a2_20d,
       CAST(count_if(a.type = 3 AND a.action_time >= TIMESTAMP '2018-03-20') AS BIGINT) AS cate_a3_20d,
       CAST(count_if(a.type = 4 AND a.action_time >= TIMESTAMP '2018-03-20') AS BIGINT) AS cate_a4_20d,
       CAST(count_if(a.type = 5 AND a.action_time >= TIMESTAMP '2018-03-20') AS BIGINT) AS cate_a5_20d
FROM actions a JOIN products p ON a.sku_id = p.sku_id
WHERE a.action_time >= TIMESTAMP '2018-03-01' AND a.action_time < TIMESTAMP '2018-04-09' AND p.cate IS NOT NULL
GROUP BY p.cate
HAVING count_if(a.action_time >= TIMESTAMP '2018-03-01') > 0
