SELECT book, word FROM tokens
