SELECT c.day, c.word, c.n_est, t.n_tokens
FROM (
    SELECT day, word, count(*) AS n_est FROM (
        SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, unnest(
            CASE WHEN title IS NULL THEN NULL
                 WHEN regexp_replace(title, '[ \t\n\x0B\f\r]+$', '') = '' AND title <> '' THEN []::VARCHAR[]
                 ELSE string_split_regex(regexp_replace(title, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
            END) AS word
        FROM first_posts)
    GROUP BY ALL
) c
JOIN (
    SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, sum(len(
        CASE WHEN title IS NULL THEN []::VARCHAR[]
             WHEN regexp_replace(title, '[ \t\n\x0B\f\r]+$', '') = '' AND title <> '' THEN []::VARCHAR[]
             ELSE string_split_regex(regexp_replace(title, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
        END))::BIGINT AS n_tokens
    FROM first_posts GROUP BY ALL
) t USING (day)
WHERE c.n_est >= 0.001 * t.n_tokens
