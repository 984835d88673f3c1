-- uses: file_lines
WITH places AS (
  SELECT feed, delivered_on, header_name, min(list_position(header, header_name)) AS place
  FROM (SELECT *, unnest(header) AS header_name FROM file_lines WHERE record_no = 0)
  GROUP BY ALL
), steps AS (
  SELECT feed, delivered_on, header_name, lag(place) OVER history AS old_position,
         place AS new_position
  FROM (SELECT DISTINCT feed, delivered_on FROM places)
  JOIN (SELECT DISTINCT feed, header_name FROM places) USING (feed)
  LEFT JOIN places USING (feed, delivered_on, header_name)
  WINDOW history AS (PARTITION BY feed, header_name ORDER BY delivered_on)
  QUALIFY row_number() OVER history > 1
)
SELECT feed, delivered_on, header_name,
       if(old_position IS NULL, 'added', if(new_position IS NULL, 'dropped', 'moved')) AS change,
       old_position, new_position
FROM steps
WHERE old_position IS DISTINCT FROM new_position
