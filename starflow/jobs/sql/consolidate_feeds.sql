-- uses: raw_rows, missing_spellings
SELECT * RENAME (branch AS tier2_partnername, lfd AS lfd_flag)
FROM (
  SELECT feed, row_id, delivered_on, arrival_no,
         list_filter([COLUMNS(r.* EXCLUDE (feed, row_id, delivered_on, arrival_no))],
                     lambda cell: NOT list_contains(spellings, cell))[1] AS "\0"
  FROM raw_rows r, missing_spellings
)
