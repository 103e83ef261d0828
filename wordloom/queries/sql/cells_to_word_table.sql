WITH latest AS (
    SELECT row_key, family, qualifier, arg_max(cell_value, written_at) AS bytes,
           max(written_at) AS written_at, count(*) AS n_versions
    FROM store_cells GROUP BY row_key, family, qualifier
),
decoded AS (
    SELECT *,
           CASE WHEN qualifier = 'average num' AND octet_length(bytes) = 8
                THEN bytes::BIT::DOUBLE END AS number
    FROM latest
)
SELECT hex(row_key) AS row_key_hex, try(decode(row_key)) AS word,
       max(number) FILTER (family = 'Content' AND isfinite(number)) AS avg_count,
       max(number) FILTER (family = 'Average' AND isfinite(number)) AS legacy_avg_count,
       count(*) AS n_columns, sum(n_versions)::BIGINT AS n_versions,
       max(written_at) AS last_written_at
FROM decoded GROUP BY row_key
