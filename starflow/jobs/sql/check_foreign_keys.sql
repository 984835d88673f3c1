WITH facts AS (
  SELECT 'fsellout' AS table_name, fato_id AS id, data_key, tipo_venda_key, produto_key
  FROM fsellout
  UNION ALL
  SELECT 'fsellout_staging', staged_id, data_key, tipo_venda_key, produto_key FROM fsellout_staging
), orphans AS (
  SELECT *, 'data_key' AS column_name, data_key AS missing_key
  FROM facts ANTI JOIN dim_data USING (data_key)
  UNION ALL
  SELECT *, 'tipo_venda_key', tipo_venda_key
  FROM facts ANTI JOIN dim_tipo_venda USING (tipo_venda_key)
  UNION ALL
  SELECT *, 'produto_key', produto_key FROM facts ANTI JOIN dim_produto USING (produto_key)
)
SELECT table_name, column_name, missing_key, count(*) AS orphan_rows, min(id) AS first_id
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
