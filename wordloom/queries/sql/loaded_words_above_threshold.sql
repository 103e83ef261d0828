SELECT word FROM loaded WHERE "count" > 300
