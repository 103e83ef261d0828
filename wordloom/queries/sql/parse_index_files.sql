SELECT line_id, pos, word, book, tf FROM index_postings
