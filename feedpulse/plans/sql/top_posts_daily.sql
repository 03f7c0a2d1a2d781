, scores AS (
    SELECT json_extract_string(p, '$.id') AS id, TRY_CAST(trunc(TRY_CAST(json_extract_string(p, '$.score') AS DOUBLE)) AS BIGINT) AS score
    FROM raw_posts WHERE json_type(p, '$.score') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(p, '$.id') ORDER BY ingest_ts DESC, seq DESC) = 1
), ranked AS (
    SELECT feed, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, id, title, score,
           row_number() OVER (PARTITION BY feed, CAST(timezone('UTC', ingest_ts) AS DATE) ORDER BY score DESC, id) AS rank
    FROM first_posts JOIN scores USING (id)
)
SELECT feed, day, rank, id, title, score FROM ranked WHERE rank <= 10
