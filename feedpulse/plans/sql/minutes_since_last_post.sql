SELECT window_start, window_end, minutes_since_last_post FROM wide
