SELECT window_start, window_end, percentage_18plus FROM wide
