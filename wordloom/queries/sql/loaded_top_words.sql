SELECT word, "count" FROM loaded ORDER BY "count" DESC NULLS LAST, word NULLS LAST LIMIT 100
