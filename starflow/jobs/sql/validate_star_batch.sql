-- uses: transform_star, build_reseller_dimension, build_distributor_dimension
WITH cells AS (
  SELECT 'fsellout' AS table_name, unnest(['chave_negocio', 'invoice_number', 'projeto']) AS name,
         unnest([chave_negocio, invoice_number, projeto]) AS cell, unnest([255, 50, 50]) AS most
  FROM transform_star
  UNION ALL SELECT 'dim_data', 'semana_fiscal', semana_fiscal, 10 FROM build_date_dimension
  UNION ALL
  SELECT 'dim_produto', unnest(['pn', 'lfd_flag']), unnest([pn, lfd_flag]), unnest([100, 10])
  FROM build_product_dimension
  UNION ALL
  SELECT 'drevenda',
         unnest(['cnpj_revenda', 'distributor_name', 'tier1_partner_code', 'tier2_partner_name',
                 'estado', 'cidade']),
         unnest([cnpj_revenda, distributor_name, tier1_partner_code, tier2_partner_name,
                 estado, cidade]),
         unnest([18, 100, 18, 100, 5, 100])
  FROM build_reseller_dimension
  UNION ALL
  SELECT 'ddistribuidor', unnest(['nome_distribuidor', 'cnpj_distribuidor']),
         unnest([nome_distribuidor, cnpj_distribuidor]), unnest([100, 18])
  FROM build_distributor_dimension
), findings AS (
  SELECT table_name, name AS column_name, 'too_long' AS problem FROM cells WHERE length(cell) > most
  UNION ALL
  SELECT table_name, name, 'is_null' FROM cells
  WHERE cell IS NULL AND name IN ('chave_negocio', 'pn', 'cnpj_revenda', 'nome_distribuidor')
  UNION ALL
  SELECT 'fsellout', 'qty', 'out_of_range' FROM transform_star WHERE TRY_CAST(qty AS INT) IS NULL
  UNION ALL
  SELECT 'fsellout', 'chave_negocio', 'repeated' FROM transform_star
  QUALIFY count(chave_negocio) OVER (PARTITION BY chave_negocio) > 1
)
SELECT *, count(*) AS bad_rows, problem <> 'repeated' AS blocks_load FROM findings GROUP BY ALL
