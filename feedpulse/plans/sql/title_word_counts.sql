SELECT window_start, window_start + INTERVAL 500 SECOND AS window_end, word, n FROM word_counts
