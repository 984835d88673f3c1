-- uses: raw_rows
SELECT cell, TRY_CAST(regexp_replace(cell, '[\s\v]', '', 'g') AS DOUBLE) AS number
FROM (SELECT qty AS cell FROM raw_rows UNION SELECT salesdate FROM raw_rows)
WHERE regexp_full_match(cell, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
