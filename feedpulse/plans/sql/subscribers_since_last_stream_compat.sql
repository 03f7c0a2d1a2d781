SELECT window_start, window_start + INTERVAL 500 SECOND AS window_end,
    CASE WHEN hi <> 0 AND lo <> 0 THEN hi - lo ELSE 0 END AS subscribers_since_last_stream
FROM (
    SELECT window_start,
        greatest(coalesce(max(subreddit_subscribers), 0), 0) AS hi,
        CASE WHEN bool_or(first_has) THEN min(subreddit_subscribers)
             ELSE least(coalesce(min(subreddit_subscribers), 0), 0) END AS lo
    FROM (
        SELECT window_start, subreddit_subscribers,
            (row_number() OVER (PARTITION BY window_start ORDER BY ingest_ts, seq) = 1
             AND subreddit_subscribers IS NOT NULL) AS first_has
        FROM windowed)
    GROUP BY window_start)
