SELECT window_start, window_end, n_posts, most_popular_word_in_title, percentage_18plus,
       percentage_original_content, most_frequent_author, most_frequent_domain,
       minutes_since_last_post, subscribers_since_last_stream
FROM wide
