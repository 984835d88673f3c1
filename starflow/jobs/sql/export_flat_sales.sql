SELECT fato_id, chave_negocio, salesdate, semana_fiscal, salestype, pn, product_type, lfd_flag, qty,
       invoice_number, projeto, year(salesdate)::INTEGER AS sales_year,
       month(salesdate)::INTEGER AS sales_month
FROM fsellout
LEFT JOIN dim_data USING (data_key)
LEFT JOIN dim_tipo_venda USING (tipo_venda_key)
LEFT JOIN dim_produto USING (produto_key)
