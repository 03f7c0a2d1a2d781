SELECT window_start, window_end, most_popular_word_in_title FROM wide
