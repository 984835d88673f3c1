SELECT f.*, salesdate, salestype, pn
FROM fsellout f
LEFT JOIN dim_data USING (data_key)
LEFT JOIN dim_tipo_venda USING (tipo_venda_key)
LEFT JOIN dim_produto USING (produto_key)
