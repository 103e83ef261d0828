-- DuckDB's own edit distance counts bytes, so the three edits are spelled out on code points.
WITH lacking AS (SELECT typed FROM typed_words ANTI JOIN stored_averages ON typed = word),
typed_less_one AS (
    SELECT typed, place, left(typed, place) || substr(typed, place + 2) AS rest
    FROM (SELECT typed, unnest(range(length(typed))) AS place FROM lacking)
),
stored_less_one AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM stored_averages)
),
candidates AS (
    SELECT typed, word FROM typed_less_one JOIN stored_less_one USING (place, rest)
    UNION SELECT typed, word FROM lacking JOIN stored_less_one ON rest = typed
    UNION SELECT typed, word FROM typed_less_one JOIN stored_averages ON rest = word
)
SELECT typed,
       row_number() OVER (PARTITION BY typed ORDER BY avg_count DESC, word)::INTEGER AS rank,
       word, avg_count
FROM candidates JOIN stored_averages USING (word)
QUALIFY rank <= 3
