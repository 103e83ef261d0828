SELECT word, "count" FROM loaded
