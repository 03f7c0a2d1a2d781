SELECT feed, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, count(*) AS n_posts,
       min(subreddit_subscribers) AS min_subscribers, max(subreddit_subscribers) AS max_subscribers,
       arg_max(subreddit_subscribers, (epoch_us(ingest_ts), seq))
           FILTER (WHERE subreddit_subscribers IS NOT NULL) AS last_subscribers
FROM first_posts GROUP BY ALL
