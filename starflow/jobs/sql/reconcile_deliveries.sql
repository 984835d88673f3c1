-- uses: quarantine_filtered_rows, current_sales
WITH fates AS (
  SELECT feed, r.delivered_on, q.qty,
         CASE WHEN reason IS NOT NULL THEN 'filtered' WHEN problem IS NOT NULL THEN 'unloadable'
              WHEN versions IS NOT NULL THEN 'current' ELSE 'superseded' END AS fate
  FROM raw_rows r
  JOIN coerce_quantity q USING (feed, row_id)
  LEFT JOIN quarantine_filtered_rows USING (feed, row_id)
  LEFT JOIN quarantine_unloadable_rows USING (feed, row_id)
  LEFT JOIN current_sales USING (feed, row_id)
)
SELECT feed, delivered_on, count(*) AS raw_rows,
       count(*) FILTER (fate = 'filtered') AS filtered_rows,
       count(*) FILTER (fate = 'unloadable') AS unloadable_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'current') AS current_rows,
       sum(if(fate = 'superseded', qty, 0))::BIGINT AS superseded_units,
       sum(if(fate = 'current', qty, 0))::BIGINT AS current_units
FROM fates
GROUP BY ALL
