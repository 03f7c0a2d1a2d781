SELECT seq, 'posts.raw' AS topic, CAST(NULL AS BLOB) AS key, encode(value) AS value
FROM feed_messages WHERE value IS NOT NULL
