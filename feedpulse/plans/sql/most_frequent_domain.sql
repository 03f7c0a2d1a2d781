SELECT window_start, window_end, most_frequent_domain FROM wide
