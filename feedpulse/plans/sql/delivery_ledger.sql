WITH arrived AS (
    SELECT log, number, count(*) AS n FROM (
        SELECT topic || '/' || kafka_partition AS log, kafka_offset AS number FROM topic_records
        UNION ALL SELECT 'landing', seq FROM feed_messages) GROUP BY ALL
), compared AS (
    SELECT *, lag(number) OVER (PARTITION BY log ORDER BY number) AS before FROM arrived
), again AS (
    SELECT *, number - row_number() OVER (PARTITION BY log ORDER BY number) AS run FROM arrived WHERE n > 1
)
SELECT log, before + 1 AS first_number, number - 1 AS last_number, 'missing' AS state, 0 AS n_extra FROM compared WHERE number > before + 1
UNION ALL
SELECT log, min(number), max(number), 'redelivered', CAST(sum(n - 1) AS BIGINT) FROM again GROUP BY log, run
