WITH distinct_lines AS (
    SELECT file_id, file_name, line_no, text, words, count(*) AS n_copies
    FROM split_lines GROUP BY ALL
)
SELECT file_id, file_name, len(string_split(rtrim(file_name, '.'), '.')) >= 3 AS name_ok,
       count(*) AS n_lines,
       sum(n_copies - 1)::BIGINT AS n_resent,
       max(line_no) - min(line_no) + 1 - count(*) AS n_missing,
       count(*) FILTER (text IS NULL) AS n_null,
       sum(len(words))::BIGINT AS n_tokens,
       sum(len([word FOR word IN words IF strlen(word) > 65535]))::BIGINT AS n_oversize
FROM distinct_lines GROUP BY file_id, file_name
