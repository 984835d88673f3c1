-- uses: consolidate_feeds, coerce_quantity, quarantine_filtered_rows
WITH tidied AS (
  SELECT distributor, reason, bad_value, q.qty AS units,
         [upper(trim(regexp_replace(cell, '[\s\v]+', ' ', 'g'), ' '))
          FOR cell IN [salesdate, salestype, product_type]] AS cells,
         replace(split_part(cells[1], ' ', 1), '-', '/') AS day
  FROM quarantine_filtered_rows
  JOIN consolidate_feeds USING (feed, row_id)
  JOIN coerce_quantity q USING (feed, row_id)
)
SELECT distributor, reason, count(*) AS row_count, sum(units)::DECIMAL(38, 0) AS lost_units,
       min(bad_value) AS example
FROM tidied
WHERE (reason <> 'date'
       OR CASE WHEN regexp_full_match(day, '\d{4}/\d\d?/\d\d?') THEN try_strptime(day, '%Y/%m/%d')
               WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%d/%m/%Y')
          END BETWEEN DATE '1677-09-22' AND DATE '2262-04-11')
  AND cells[2] IN ('SELLOUT', 'SELTRU')
  AND distributor IS DISTINCT FROM 'NAGEM_BRANDSHOP'
  AND cells[3] IN ('MON', 'LFD', 'MOBILE', 'TABLET', 'NOTE PC')
GROUP BY ALL
