WITH points AS (
    SELECT book, ln(tf) AS y, ln(row_number() OVER (PARTITION BY book ORDER BY tf DESC)) AS x
    FROM counts
)
SELECT book, count(*) AS n_words, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r_squared
FROM points GROUP BY book HAVING min(y) < max(y)
