-- uses: consolidate_feeds, coerce_quantity, normalize_dates, resolve_reseller
SELECT feed, row_id, delivered_on, arrival_no,
       distributor || '_' || coalesce(invoice_number, 'nan') || '_' || pn || '_'
         || strftime(d.salesdate, '%Y%m%d') || '_' || q.qty AS chave_negocio,
       d.salesdate, salestype, pn, product_type, lfd_flag, q.qty, invoice_number, projeto,
       fiscal_week, distributor, tier1_code, tier2_code, end_customer_code, cnpj_revenda,
       tier2_partnername, tier2_partnerstate, tier2_partnercity
FROM consolidate_feeds
JOIN coerce_quantity q USING (feed, row_id)
JOIN normalize_dates d USING (feed, row_id)
JOIN resolve_reseller USING (feed, row_id)
WHERE d.salesdate IS NOT NULL
  AND salestype IN ('Sellout', 'Seltru')
  AND distributor IS DISTINCT FROM 'NAGEM_BRANDSHOP'
  AND product_type IN ('MON', 'LFD', 'MOBILE', 'TABLET', 'NOTE PC')
