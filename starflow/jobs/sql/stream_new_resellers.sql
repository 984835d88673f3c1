-- uses: clean_rows
SELECT cnpj_revenda, delivered_on AS first_delivered_on, distributor, tier2_partnername,
       count(*) OVER reseller AS row_count
FROM clean_rows ANTI JOIN drevenda USING (cnpj_revenda)
WHERE cnpj_revenda IS NOT NULL
WINDOW reseller AS (PARTITION BY cnpj_revenda)
QUALIFY arrival_no = min(arrival_no) OVER reseller
