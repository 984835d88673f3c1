-- uses: loadable_rows
SELECT chave_negocio, feed, row_id, delivered_on,
       min(delivered_on) OVER same_key AS first_delivered_on, count(*) OVER same_key AS versions,
       salesdate, salestype, pn, product_type, qty, invoice_number, projeto, distributor,
       tier1_code, tier2_code, end_customer_code, cnpj_revenda, tier2_partnerstate
FROM loadable_rows
WINDOW same_key AS (PARTITION BY chave_negocio)
QUALIFY arrival_no = max(arrival_no) OVER same_key
