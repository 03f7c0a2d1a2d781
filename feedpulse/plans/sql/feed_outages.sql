, polls AS (
    SELECT DISTINCT seq, ingest_ts, feed, status = 'ok' AS ok FROM classified
), counted AS (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY feed ORDER BY ingest_ts, seq) AS run,
           min(ingest_ts) FILTER (ok) OVER (PARTITION BY feed ORDER BY ingest_ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ok
    FROM polls
)
SELECT feed, arg_min(seq, (ingest_ts, seq)) AS first_seq, min(ingest_ts) AS started_at, count(*) AS n_messages, min(next_ok) AS recovered_at
FROM counted WHERE NOT ok GROUP BY feed, run
