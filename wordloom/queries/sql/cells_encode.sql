SELECT hex(encode(word)) AS row_key_hex, 'Content' AS family, 'average num' AS qualifier,
       hex(avg_count::BIT::BLOB) AS value_hex
FROM stored_averages
