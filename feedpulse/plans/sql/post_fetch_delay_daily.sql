SELECT feed, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, count(*) AS n_posts,
       count(*) FILTER (WHERE epoch_us(ingest_ts) / 1e6 - created_utc > 3600) AS n_late,
       CAST(floor(max(epoch_us(ingest_ts) / 1e6 - created_utc) / 60) AS BIGINT) AS max_delay_minutes
FROM first_posts WHERE created_utc IS NOT NULL GROUP BY ALL
