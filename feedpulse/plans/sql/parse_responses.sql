SELECT seq, ingest_ts, feed, status FROM classified
