-- uses: clean_rows
WITH sightings AS (
  SELECT 'dim_produto' AS table_name, pn AS spelling, false AS stored FROM clean_rows
  UNION ALL SELECT 'ddistribuidor', distributor, false FROM clean_rows
  UNION ALL SELECT 'dim_produto', pn, true FROM dim_produto
  UNION ALL SELECT 'ddistribuidor', nome_distribuidor, true FROM ddistribuidor
)
SELECT table_name, spelling,
       translate(trim(spelling, ' ' || chr(160)),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded_key,
       count(*) OVER (PARTITION BY table_name, folded_key) AS spellings,
       count(*) FILTER (NOT stored) AS feed_rows, bool_or(stored) AS is_stored
FROM sightings
WHERE spelling IS NOT NULL
GROUP BY table_name, spelling
QUALIFY spellings > 1
