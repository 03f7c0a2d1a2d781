SELECT window_start, window_end, most_frequent_author FROM wide
