WITH frequencies AS (
    SELECT word, count(*) AS total FROM (SELECT unnest(words) AS word FROM split_lines) GROUP BY word
)
SELECT word, total, row_number() OVER falling AS rank,
       (sum(total) OVER falling)::BIGINT AS running_total,
       (sum(total) OVER falling)::DOUBLE / sum(total) OVER () AS coverage
FROM frequencies WINDOW falling AS (ORDER BY total DESC, word)
