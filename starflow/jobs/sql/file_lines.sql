WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY delivered_on, feed, file_id ORDER BY line_id) - 1
              AS record_no
  FROM feed_lines
  WHERE line_text <> '' AND feed IN ('MON', 'MOB')
), parsed AS (
  SELECT *, if(record_no = 0 AND line_text[1] = chr(65279), line_text[2:], line_text) AS body,
         [if(cell[1] = '"', replace(cell[2:-3], '""', '"'), cell[:-2])
          FOR cell IN regexp_extract_all(body || ';', '("([^"]|"")*"|[^";]*);')] AS cells
  FROM numbered
)
SELECT delivered_on, feed, file_id, record_no, cells,
       first(cells) OVER (PARTITION BY delivered_on, feed, file_id ORDER BY record_no) AS header
FROM parsed
