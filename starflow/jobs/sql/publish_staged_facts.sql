-- uses: check_not_null, check_domains
WITH latest AS (
  SELECT *, min(staged_id) OVER same_key AS first_id
  FROM fsellout_staging
  ANTI JOIN check_not_null USING (staged_id)
  ANTI JOIN check_domains USING (staged_id)
  SEMI JOIN dim_data USING (data_key)
  SEMI JOIN dim_tipo_venda USING (tipo_venda_key)
  SEMI JOIN dim_produto USING (produto_key)
  WINDOW same_key AS (PARTITION BY chave_negocio)
  QUALIFY staged_id = max(staged_id) OVER same_key
)
SELECT *, 'kept' AS load_action FROM fsellout ANTI JOIN latest USING (chave_negocio)
UNION ALL
SELECT coalesce(fato_id, (SELECT coalesce(max(fato_id), 0) FROM fsellout)
                         + row_number() OVER (PARTITION BY fato_id IS NULL ORDER BY first_id)),
       latest.* EXCLUDE (staged_id, first_id) REPLACE (latest.qty::INTEGER AS qty),
       if(fato_id IS NULL, 'inserted', 'updated')
FROM latest LEFT JOIN fsellout USING (chave_negocio)
