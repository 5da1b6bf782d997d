WITH c AS (SELECT DISTINCT CAST(action_time AS DATE) AS cutoff FROM actions WHERE action_time IS NOT NULL),
     k AS (SELECT unnest([1, 2, 3, 5, 7, 10, 15, 20, 21, 30]) AS k)
SELECT c.cutoff, CAST(k.k AS INTEGER) AS k, CAST(c.cutoff - k.k AS DATE) AS start,
       strftime(CAST(c.cutoff - k.k AS DATE), '%Y-%m-%d') AS start_text
FROM c, k
