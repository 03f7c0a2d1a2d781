SELECT w.window_start, w.window_end, w.n_posts, w.most_popular_word_in_title, w.percentage_18plus,
       w.percentage_original_content, w.most_frequent_author, w.most_frequent_domain,
       coalesce(g.m, 0) AS minutes_since_last_post,
       CASE WHEN s.hi <> 0 AND s.lo <> 0 THEN s.hi - s.lo ELSE 0 END AS subscribers_since_last_stream
FROM wide w
LEFT JOIN (
    SELECT window_start, CAST(trunc(max(t) - min(t)) AS BIGINT) // 60 AS m FROM (
        SELECT window_start, CAST(created_utc AS FLOAT) AS t,
            row_number() OVER (PARTITION BY window_start ORDER BY CAST(created_utc AS FLOAT) DESC) AS rn
        FROM windowed WHERE CAST(created_utc AS FLOAT) > 0)
    WHERE rn <= 2 GROUP BY window_start HAVING count(*) = 2
) g USING (window_start)
JOIN (
    SELECT window_start,
        greatest(coalesce(max(subreddit_subscribers), 0), 0) AS hi,
        CASE WHEN bool_or(first_has) THEN min(subreddit_subscribers)
             ELSE least(coalesce(min(subreddit_subscribers), 0), 0) END AS lo
    FROM (
        SELECT window_start, subreddit_subscribers,
            (row_number() OVER (PARTITION BY window_start ORDER BY ingest_ts, seq) = 1
             AND subreddit_subscribers IS NOT NULL) AS first_has
        FROM windowed)
    GROUP BY window_start
) s USING (window_start)
