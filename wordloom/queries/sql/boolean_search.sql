WITH wanted_words AS (
    SELECT search_id, len(list_distinct(wanted)) AS n_wanted, unnest(list_distinct(wanted)) AS word
    FROM searches
),
excluded AS (
    SELECT search_id, book
    FROM (SELECT search_id, unnest(unwanted) AS word FROM searches) JOIN counts USING (word)
)
SELECT search_id, book, sum(tf)::BIGINT AS hits
FROM wanted_words JOIN counts USING (word) ANTI JOIN excluded USING (search_id, book)
GROUP BY search_id, book, n_wanted
HAVING count(*) = n_wanted
