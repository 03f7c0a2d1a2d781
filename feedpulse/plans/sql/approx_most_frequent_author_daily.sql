SELECT d.day, t.author, d.n_posts, d.n_authored
FROM (
    SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, count(*) AS n_posts, count(author) AS n_authored
    FROM first_posts GROUP BY ALL
) d
LEFT JOIN (
    SELECT day, author FROM (
        SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, author, count(*) AS n
        FROM first_posts WHERE author IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, author) = 1
) t USING (day)
