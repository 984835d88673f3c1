-- uses: file_lines, header_names
WITH files AS (
  SELECT delivered_on, count(DISTINCT file_id) FILTER (feed = 'MON') AS mon_files,
         count(DISTINCT file_id) FILTER (feed = 'MOB') AS mob_files
  FROM feed_lines
  GROUP BY ALL
), contents AS (
  SELECT delivered_on, mon_files, mob_files, count(*) FILTER (record_no > 0) AS records,
         count(*) FILTER (len(cells) > len(header)) AS malformed_records,
         coalesce(flatten(list(header) FILTER (record_no = 0)), []) AS seen
  FROM files LEFT JOIN file_lines USING (delivered_on)
  GROUP BY ALL
)
SELECT contents.* EXCLUDE (seen),
       coalesce(array_to_string(list_sort(
         [name FOR name IN names IF name <> 'LFD' AND NOT list_contains(seen, name)]), ','), '')
         AS missing_columns,
       CASE WHEN mon_files = 0 OR mob_files = 0 THEN 'missing_feed'
            WHEN malformed_records > 0 THEN 'malformed'
            WHEN records = 0 THEN 'empty'
            WHEN missing_columns <> '' THEN 'missing_columns'
            ELSE 'ok' END AS status
FROM contents, header_names
