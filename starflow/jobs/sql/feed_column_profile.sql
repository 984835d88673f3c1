-- uses: raw_rows, missing_spellings
WITH cells AS (
  SELECT * FROM (SELECT * EXCLUDE (row_id, delivered_on, arrival_no) FROM raw_rows)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
), frequencies AS (
  SELECT feed, column_name, if(list_contains(spellings, cell), NULL, cell) AS text, count(*) AS n
  FROM cells, missing_spellings
  GROUP BY ALL
)
SELECT feed, column_name, sum(n)::BIGINT AS row_count,
       sum(if(text IS NULL, n, 0))::BIGINT AS missing_cells, count(text) AS distinct_values,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
       max(if(text IS NULL, 0, n)) AS top_count
FROM frequencies
GROUP BY ALL
