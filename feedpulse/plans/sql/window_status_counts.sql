SELECT to_timestamp(epoch_us(ingest_ts) // 500000000 * 500) AS window_start,
       to_timestamp(epoch_us(ingest_ts) // 500000000 * 500 + 500) AS window_end,
       status, count(DISTINCT seq) AS n_messages
FROM classified GROUP BY ALL
