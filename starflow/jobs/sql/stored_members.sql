SELECT 'dim_data' AS table_name, salesdate::VARCHAR AS natural_key, data_key AS id FROM dim_data
UNION ALL SELECT 'dim_tipo_venda', salestype, tipo_venda_key FROM dim_tipo_venda
UNION ALL SELECT 'dim_produto', pn, produto_key FROM dim_produto
UNION ALL SELECT 'drevenda', cnpj_revenda, drevenda_key FROM drevenda
UNION ALL SELECT 'ddistribuidor', nome_distribuidor, ddist_key FROM ddistribuidor
UNION ALL SELECT 'fsellout', chave_negocio, fato_id FROM fsellout
