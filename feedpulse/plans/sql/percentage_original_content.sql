SELECT window_start, window_end, percentage_original_content FROM wide
