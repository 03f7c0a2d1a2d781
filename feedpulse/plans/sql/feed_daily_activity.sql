SELECT m.feed, m.day, m.n_messages, m.n_ok, coalesce(f.n_new_posts, 0) AS n_new_posts
FROM (
    SELECT feed, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, count(DISTINCT seq) AS n_messages,
           count(DISTINCT seq) FILTER (WHERE status = 'ok') AS n_ok
    FROM classified GROUP BY ALL) m
LEFT JOIN (
    SELECT feed, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, count(*) AS n_new_posts
    FROM first_posts GROUP BY ALL) f USING (feed, day)
