-- uses: build_date_dimension, build_sales_type_dimension, build_product_dimension
SELECT feed, row_id, chave_negocio, data_key, tipo_venda_key, produto_key,
       0 AS id_revenda, 0 AS id_cf_raiz, 0 AS id_skus, 0 AS id_dist, qty, invoice_number, projeto
FROM clean_rows c
JOIN build_date_dimension USING (salesdate)
JOIN build_sales_type_dimension USING (salestype)
JOIN build_product_dimension p ON c.pn IS NOT DISTINCT FROM p.pn
