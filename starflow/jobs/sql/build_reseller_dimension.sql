-- uses: clean_rows
SELECT cnpj_revenda, distributor AS distributor_name, tier1_code AS tier1_partner_code,
       tier2_partnername AS tier2_partner_name, tier2_partnerstate AS estado,
       tier2_partnercity AS cidade, 'Venda/Revenda Raiz' AS natureza,
       row_number() OVER (ORDER BY arrival_no) AS drevenda_key
FROM (SELECT DISTINCT ON (cnpj_revenda) * FROM clean_rows ORDER BY arrival_no)
