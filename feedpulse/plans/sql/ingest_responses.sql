SELECT seq, ingest_ts, 'posts.raw' AS topic, CAST(NULL AS BLOB) AS key, value
FROM feed_messages
WHERE value IS NOT NULL AND value <> '{"message":"Forbidden","error":403}'
