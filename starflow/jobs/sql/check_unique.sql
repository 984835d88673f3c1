SELECT chave_negocio, count(*) AS copies,
       count(DISTINCT row(data_key, tipo_venda_key, produto_key, id_revenda, id_cf_raiz, id_skus,
                          id_dist, qty, invoice_number, projeto)) AS variants,
       min(staged_id) AS first_staged_id, max(staged_id) AS last_staged_id
FROM fsellout_staging
GROUP BY chave_negocio
HAVING count(chave_negocio) > 1
