WITH versions AS (
    SELECT row_key, family, qualifier, cell_value, written_at, false AS is_put FROM store_cells
    UNION ALL
    SELECT encode(word), 'Content', 'average num', avg_count::BIT::BLOB, put_at, true
    FROM winning_puts
)
SELECT hex(row_key) AS row_key_hex, family, qualifier, hex(cell_value) AS value_hex,
       written_at::TIMESTAMPTZ AS written_at,
       CASE WHEN NOT is_put THEN 'kept'
            WHEN count(*) OVER cell > 1 THEN 'updated'
            ELSE 'inserted' END AS status
FROM versions
WINDOW cell AS (PARTITION BY row_key, family, qualifier)
QUALIFY row_number() OVER (cell ORDER BY written_at DESC, is_put DESC) = 1
