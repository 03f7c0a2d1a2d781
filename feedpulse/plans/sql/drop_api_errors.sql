SELECT seq, ingest_ts, feed, value FROM classified WHERE status IN ('ok', 'no_post')
