SELECT feed, status, count(*) AS n_rows, count(DISTINCT seq) AS n_messages
FROM classified GROUP BY feed, status
