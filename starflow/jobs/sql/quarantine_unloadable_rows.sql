-- uses: clean_rows
WITH judged AS (
  SELECT *, CASE
    WHEN chave_negocio IS NULL THEN ['chave_negocio', 'is_null']
    WHEN length(chave_negocio) > 255 THEN ['chave_negocio', 'too_long']
    WHEN cnpj_revenda IS NULL THEN ['cnpj_revenda', 'is_null']
    WHEN length(cnpj_revenda) > 18 THEN ['cnpj_revenda', 'too_long']
    WHEN TRY_CAST(qty AS INTEGER) IS NULL THEN ['qty', 'out_of_range']
    WHEN length(pn) > 100 THEN ['pn', 'too_long']
    WHEN length(distributor) > 100 THEN ['distributor', 'too_long']
    WHEN length(invoice_number) > 50 THEN ['invoice_number', 'too_long']
    WHEN length(projeto) > 50 THEN ['projeto', 'too_long']
    WHEN length(tier1_code) > 18 THEN ['tier1_code', 'too_long']
    WHEN length(tier2_partnername) > 100 THEN ['tier2_partnername', 'too_long']
    WHEN length(tier2_partnerstate) > 5 THEN ['tier2_partnerstate', 'too_long']
    WHEN length(tier2_partnercity) > 100 THEN ['tier2_partnercity', 'too_long']
    WHEN length(fiscal_week) > 10 THEN ['fiscal_week', 'too_long']
    WHEN length(lfd_flag) > 10 THEN ['lfd_flag', 'too_long']
  END AS finding
  FROM clean_rows
)
SELECT feed, row_id, delivered_on, finding[1] AS column_name, finding[2] AS problem
FROM judged
WHERE finding IS NOT NULL
