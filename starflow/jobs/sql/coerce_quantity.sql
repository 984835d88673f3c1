-- uses: raw_rows, numerals
SELECT feed, row_id, coalesce(TRY_CAST(trunc(number) AS BIGINT), 0) AS qty,
       number IS NULL AS defaulted
FROM raw_rows LEFT JOIN numerals ON qty = cell AND number >= -pow(2, 63) AND number < pow(2, 63)
