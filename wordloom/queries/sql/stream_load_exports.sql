WITH skipped AS (
    SELECT source_file, count(*) FILTER (NOT is_row) AS n_skipped
    FROM export_fields GROUP BY source_file
)
SELECT source_file, count(loaded.source_file) AS n_loaded, n_skipped,
       count(loaded.source_file) FILTER (word IS NULL OR "count" IS NULL) AS n_incomplete,
       count(*) FILTER ("count" > 300) AS n_above, max("count") AS max_count
FROM skipped LEFT JOIN loaded USING (source_file)
GROUP BY source_file, n_skipped
