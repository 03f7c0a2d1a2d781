SELECT seq, ingest_ts, feed, value FROM feed_messages
WHERE value IS NOT NULL AND value <> '{"message":"Forbidden","error":403}'
