SELECT seq, ingest_ts, feed, value FROM feed_messages
