SELECT word, count(*) AS n_books, sum(tf)::DOUBLE / count(*) AS avg_count,
       median(tf) AS median_tf, stddev_pop(tf) AS stddev_tf, max(tf) AS max_tf,
       max(tf) / sum(tf)::DOUBLE AS top_share
FROM counts GROUP BY word
