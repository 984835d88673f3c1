SELECT staged_id, column_name, chave_negocio
FROM (
  SELECT *, unnest(['chave_negocio', 'data_key', 'tipo_venda_key', 'produto_key', 'qty'])
              AS column_name,
         unnest([length(chave_negocio), data_key, tipo_venda_key, produto_key, qty]) AS cell
  FROM fsellout_staging
)
WHERE cell IS NULL
