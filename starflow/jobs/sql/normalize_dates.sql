-- uses: raw_rows, numerals
WITH parsed AS (
  SELECT feed, row_id, number,
         CASE WHEN abs(number) < 1e6 THEN DATE '1899-12-30' + floor(number)::INTEGER
              WHEN regexp_full_match(salesdate, '\d\d?/\d\d?/\d{4}')
              THEN try_strptime(salesdate, '%d/%m/%Y')::DATE END AS day,
         day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' AS is_valid
  FROM raw_rows LEFT JOIN numerals ON salesdate = cell
)
SELECT feed, row_id, if(is_valid, day, NULL) AS salesdate,
       if(is_valid, if(number IS NULL, 'day_first', 'serial'), 'invalid') AS date_form
FROM parsed
