SELECT id, seq, ingest_ts, feed, title, over_18, is_original_content, author, domain,
       created_utc, subreddit_subscribers
FROM first_posts
