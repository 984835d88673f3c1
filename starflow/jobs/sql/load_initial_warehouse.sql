-- uses: current_sales, fed_members
WITH members AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY first_no) AS id FROM fed_members
)
SELECT f.id AS fato_id, chave_negocio, d.id AS data_key, t.id AS tipo_venda_key,
       p.id AS produto_key, 0 AS id_revenda, 0 AS id_cf_raiz, 0 AS id_skus, 0 AS id_dist,
       qty::INTEGER AS qty, invoice_number, projeto, salesdate, salestype, pn
FROM current_sales
JOIN members f ON f.table_name = 'fsellout' AND f.natural_key = chave_negocio
JOIN members d ON d.table_name = 'dim_data' AND d.natural_key = salesdate::VARCHAR
JOIN members t ON t.table_name = 'dim_tipo_venda' AND t.natural_key = salestype
JOIN members p ON p.table_name = 'dim_produto' AND p.natural_key = pn
