-- uses: clean_rows
WITH compared AS (
  SELECT 'dim_produto' AS table_name, produto_key AS member_key,
         unnest(['product_type', 'lfd_flag']) AS column_name,
         unnest([p.product_type, p.lfd_flag]) AS stored_value,
         unnest([c.product_type, c.lfd_flag]) AS feed_value, delivered_on, arrival_no
  FROM dim_produto p JOIN clean_rows c USING (pn)
  UNION ALL
  SELECT 'drevenda', drevenda_key, unnest(['tier2_partner_name', 'estado', 'cidade']),
         unnest([tier2_partner_name, estado, cidade]),
         unnest([tier2_partnername, tier2_partnerstate, tier2_partnercity]),
         delivered_on, arrival_no
  FROM drevenda r JOIN clean_rows ON r.cnpj_revenda = tier2_code
)
SELECT * EXCLUDE (arrival_no)
FROM compared
WHERE feed_value IS NOT NULL
QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY table_name, member_key, column_name)
    AND feed_value IS DISTINCT FROM stored_value
