SELECT id, count(*) AS n_rows, count(DISTINCT seq) AS n_copies,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM posts GROUP BY id
