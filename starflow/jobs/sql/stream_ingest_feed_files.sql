-- uses: file_records
WITH files AS (
  SELECT delivered_on, feed, file_id, coalesce(bool_or(is_malformed), false) AS is_rejected,
         count(record_no) AS records, count(DISTINCT pn) AS products, count(qty) AS quantities
  FROM (SELECT DISTINCT delivered_on, feed, file_id FROM feed_lines WHERE feed IN ('MON', 'MOB'))
  LEFT JOIN file_records USING (delivered_on, feed, file_id)
  GROUP BY ALL
)
SELECT delivered_on, feed, file_id, if(is_rejected, 'rejected', 'ingested') AS status,
       if(is_rejected, 0, records) AS records, if(is_rejected, 0, products) AS products,
       if(is_rejected, 0, records - quantities) AS missing_quantities
FROM files
