WITH landed AS (
    SELECT seq, any_value(feed) AS feed, epoch_us(any_value(ingest_ts)) AS arrived FROM feed_messages GROUP BY seq
), compared AS (
    SELECT feed, arrived, max(arrived) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - (arrived // 500000000 + 1) * 500000000 AS behind
    FROM landed
)
SELECT feed, DATE '1970-01-01' + CAST(arrived // 86400000000 AS INTEGER) AS day, count(*) AS n_messages,
       count(*) FILTER (behind >= 3600000000) AS n_late,
       coalesce(max(CASE WHEN behind >= 0 THEN behind // 1000000 + 1 ELSE 0 END), 0) AS needed_allowance_s
FROM compared GROUP BY ALL
