SELECT window_start, window_end, subscribers_since_last_stream FROM wide
