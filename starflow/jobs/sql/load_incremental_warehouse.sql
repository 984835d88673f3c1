-- uses: current_sales, loaded_members
SELECT f.*, TRY_CAST(d.natural_key AS DATE) AS salesdate, t.natural_key AS salestype,
       p.natural_key AS pn
FROM fsellout f
ANTI JOIN current_sales USING (chave_negocio)
LEFT JOIN loaded_members d ON d.table_name = 'dim_data' AND d.id = data_key
LEFT JOIN loaded_members t ON t.table_name = 'dim_tipo_venda' AND t.id = tipo_venda_key
LEFT JOIN loaded_members p ON p.table_name = 'dim_produto' AND p.id = produto_key
UNION ALL
SELECT f.id, chave_negocio, d.id, t.id, p.id, 0, 0, 0, 0, qty::INTEGER, invoice_number, projeto,
       salesdate, salestype, pn
FROM current_sales
JOIN loaded_members f ON f.table_name = 'fsellout' AND f.natural_key = chave_negocio
JOIN loaded_members d ON d.table_name = 'dim_data' AND d.natural_key = salesdate::VARCHAR
JOIN loaded_members t ON t.table_name = 'dim_tipo_venda' AND t.natural_key = salestype
JOIN loaded_members p ON p.table_name = 'dim_produto' AND p.natural_key = pn
