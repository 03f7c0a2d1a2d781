SELECT w.window_start, w.window_end, coalesce(g.m, 0) AS minutes_since_last_post
FROM wide w LEFT JOIN (
    SELECT window_start, CAST(trunc(max(t) - min(t)) AS BIGINT) // 60 AS m FROM (
        SELECT window_start, CAST(created_utc AS FLOAT) AS t,
            row_number() OVER (PARTITION BY window_start ORDER BY CAST(created_utc AS FLOAT) DESC) AS rn
        FROM windowed WHERE CAST(created_utc AS FLOAT) > 0)
    WHERE rn <= 2 GROUP BY window_start HAVING count(*) = 2
) g USING (window_start)
