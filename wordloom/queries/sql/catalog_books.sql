WITH names AS (
    SELECT file_name, string_split(rtrim(file_name, '.'), '.') AS parts,
           count(DISTINCT file_id) AS n_files, count(*) AS n_rows
    FROM corpus_lines GROUP BY file_name
)
SELECT file_name,
       CASE WHEN len(parts) >= 3 THEN array_to_string(parts[:-3], '.') END AS book,
       CASE WHEN len(parts) >= 3 THEN regexp_extract(parts[1], '^[^0-9]*') END AS author,
       CASE WHEN len(parts) >= 3 THEN parts[2] END AS title,
       n_files, n_rows
FROM names
