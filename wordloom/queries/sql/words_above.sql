SELECT word FROM totals WHERE avg_count > 300
