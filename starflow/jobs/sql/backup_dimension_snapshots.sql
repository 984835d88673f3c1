-- uses: transform_star, build_reseller_dimension, build_distributor_dimension
SELECT 'Ddata' AS dataset, data_key AS member_key, salesdate::VARCHAR AS natural_key,
       semana_fiscal AS main_attribute
FROM build_date_dimension
UNION ALL SELECT 'Dtipovenda', tipo_venda_key, salestype, NULL FROM build_sales_type_dimension
UNION ALL SELECT 'Dproduto', produto_key, pn, product_type FROM build_product_dimension
UNION ALL
SELECT 'Drevenda', drevenda_key, cnpj_revenda, tier2_partner_name FROM build_reseller_dimension
UNION ALL
SELECT 'Ddistribuidor', ddist_key, nome_distribuidor, cnpj_distribuidor
FROM build_distributor_dimension
