WITH requests AS (
    SELECT DISTINCT lookup_id, floor(epoch(asked_at) / 21600)::BIGINT AS slide,
           avg_count IS NOT NULL AS found
    FROM word_lookups LEFT JOIN stored_averages USING (word)
)
SELECT to_timestamp(21600 * first_slide) AS window_start, count(*) AS n_lookups,
       count(*) FILTER (found) AS n_found, n_found / n_lookups AS hit_rate
FROM (SELECT found, slide - unnest([0, 1, 2, 3]) AS first_slide FROM requests)
GROUP BY first_slide
