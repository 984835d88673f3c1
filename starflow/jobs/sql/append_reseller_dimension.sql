-- uses: loaded_members
SELECT *, false AS is_new FROM drevenda
UNION ALL
SELECT id, cnpj_revenda, distributor, tier1_code, tier2_partnername, tier2_partnerstate,
       tier2_partnercity, 'Venda/Revenda Raiz', true
FROM (SELECT DISTINCT ON (cnpj_revenda) * FROM loadable_rows ORDER BY arrival_no)
JOIN loaded_members ON table_name = 'drevenda' AND natural_key = cnpj_revenda AND is_new
