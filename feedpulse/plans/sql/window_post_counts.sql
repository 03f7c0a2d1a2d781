SELECT window_start, window_start + INTERVAL 500 SECOND AS window_end, count(*) AS n_posts
FROM windowed GROUP BY window_start
