SELECT word, book, tf FROM counts
