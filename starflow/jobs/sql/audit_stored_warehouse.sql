-- uses: check_foreign_keys
WITH records AS (
  SELECT 'fsellout' AS table_name, COLUMNS(*)::VARCHAR AS "\0" FROM fsellout
  UNION ALL BY NAME SELECT 'dim_data' AS table_name, COLUMNS(*)::VARCHAR AS "\0" FROM dim_data
  UNION ALL BY NAME
  SELECT 'dim_tipo_venda' AS table_name, COLUMNS(*)::VARCHAR AS "\0" FROM dim_tipo_venda
  UNION ALL BY NAME SELECT 'dim_produto' AS table_name, COLUMNS(*)::VARCHAR AS "\0" FROM dim_produto
  UNION ALL BY NAME SELECT 'drevenda' AS table_name, COLUMNS(*)::VARCHAR AS "\0" FROM drevenda
  UNION ALL BY NAME
  SELECT 'ddistribuidor' AS table_name, COLUMNS(*)::VARCHAR AS "\0" FROM ddistribuidor
), cells AS (
  SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies
  FROM records UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), declared AS (
  SELECT table_name, unnest(names) AS column_name, kind, most
  FROM (VALUES
    ('fsellout', ['fato_id'], 'key', NULL), ('fsellout', ['chave_negocio'], 'key', 255),
    ('fsellout', ['data_key', 'tipo_venda_key', 'produto_key'], 'link', NULL),
    ('fsellout', ['id_revenda', 'id_cf_raiz', 'id_skus', 'id_dist'], 'int', NULL),
    ('fsellout', ['qty'], 'measure', NULL), ('fsellout', ['invoice_number', 'projeto'], 'text', 50),
    ('dim_data', ['data_key', 'salesdate'], 'key', NULL),
    ('dim_data', ['dia', 'mes', 'ano'], 'int', NULL), ('dim_data', ['semana_fiscal'], 'text', 10),
    ('dim_tipo_venda', ['tipo_venda_key'], 'key', NULL),
    ('dim_tipo_venda', ['salestype'], 'key', 50), ('dim_tipo_venda', ['descricao'], 'text', 100),
    ('dim_produto', ['produto_key'], 'key', NULL), ('dim_produto', ['pn'], 'key', 100),
    ('dim_produto', ['product_type'], 'text', 50), ('dim_produto', ['lfd_flag'], 'text', 10),
    ('drevenda', ['drevenda_key'], 'key', NULL), ('drevenda', ['cnpj_revenda'], 'key', 18),
    ('drevenda', ['distributor_name', 'tier2_partner_name', 'cidade'], 'text', 100),
    ('drevenda', ['tier1_partner_code'], 'text', 18), ('drevenda', ['estado'], 'text', 5),
    ('drevenda', ['natureza'], 'text', 50), ('ddistribuidor', ['ddist_key'], 'key', NULL),
    ('ddistribuidor', ['nome_distribuidor'], 'key', 100),
    ('ddistribuidor', ['cnpj_distribuidor'], 'text', 18)
  ) AS fields(table_name, names, kind, most)
), checks AS (
  SELECT *, unnest([if(kind IN ('key', 'link', 'measure'), 'is_null', NULL),
                    if(kind IN ('int', 'measure'), 'out_of_range', NULL),
                    if(kind = 'key', 'repeated', NULL), if(kind = 'link', 'unknown_key', NULL),
                    if(most > 0, 'too_long', NULL)]) AS problem
  FROM declared
)
SELECT table_name, column_name, problem,
       count(*) FILTER (CASE problem WHEN 'is_null' THEN copies = 0
                                     WHEN 'repeated' THEN copies > 1
                                     WHEN 'too_long' THEN length(cell) > most
                                     WHEN 'unknown_key' THEN orphan_rows > 0
                                     ELSE cell <> '' AND TRY_CAST(cell AS INTEGER) IS NULL END)
         AS bad_rows
FROM checks
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN (SELECT *, missing_key::VARCHAR AS cell FROM check_foreign_keys)
  USING (table_name, column_name, cell)
WHERE problem IS NOT NULL
GROUP BY table_name, column_name, problem
