SELECT CASE grouping(sales_year, semana_fiscal, product_type)
         WHEN 0 THEN 'type' WHEN 1 THEN 'week' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       sales_year, semana_fiscal, product_type, count(*) AS facts,
       sum(if(salestype = 'Sellout', qty, 0))::BIGINT AS sellout_units,
       sum(if(salestype = 'Seltru', qty, 0))::BIGINT AS seltru_units,
       (-sum(least(qty, 0)))::BIGINT AS returned_units
FROM fsellout
JOIN (SELECT *, isoyear(salesdate)::INTEGER AS sales_year FROM dim_data) USING (data_key)
JOIN dim_tipo_venda USING (tipo_venda_key)
JOIN dim_produto USING (produto_key)
GROUP BY ROLLUP (sales_year, semana_fiscal, product_type)
HAVING count(*) > 0
