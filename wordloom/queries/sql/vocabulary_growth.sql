WITH sightings AS (
    SELECT batch_no, word, count(*) AS tf,
           batch_no = min(batch_no) OVER (PARTITION BY word) AS new_word,
           batch_no = min(batch_no) OVER (PARTITION BY word, book) AS new_posting
    FROM tokens GROUP BY batch_no, word, book
),
batches AS (
    SELECT batch_no, coalesce(sum(tf), 0)::BIGINT AS n_tokens, count(DISTINCT word) AS n_words,
           count(DISTINCT word) FILTER (new_word) AS n_new_words,
           count(*) FILTER (new_posting) AS n_new_postings
    FROM (SELECT DISTINCT batch_no FROM corpus_lines) LEFT JOIN sightings USING (batch_no)
    GROUP BY batch_no
)
SELECT *, (sum(n_new_words) OVER (ORDER BY batch_no))::BIGINT AS vocabulary_size FROM batches
