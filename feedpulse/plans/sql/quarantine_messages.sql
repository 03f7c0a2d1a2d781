SELECT DISTINCT seq, ingest_ts, feed, value, status FROM classified WHERE status <> 'ok'
