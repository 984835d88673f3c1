-- uses: load_incremental_warehouse
SELECT fato_id, n.chave_negocio, if(o.qty IS NULL, 'insert', 'update') AS change,
       if(change = 'insert', NULL, concat_ws(',',
         if(o.data_key <> n.data_key, 'data_key', NULL),
         if(o.tipo_venda_key <> n.tipo_venda_key, 'tipo_venda_key', NULL),
         if(o.produto_key <> n.produto_key, 'produto_key', NULL),
         if(o.id_revenda IS DISTINCT FROM n.id_revenda, 'id_revenda', NULL),
         if(o.id_cf_raiz IS DISTINCT FROM n.id_cf_raiz, 'id_cf_raiz', NULL),
         if(o.id_skus IS DISTINCT FROM n.id_skus, 'id_skus', NULL),
         if(o.id_dist IS DISTINCT FROM n.id_dist, 'id_dist', NULL),
         if(o.qty <> n.qty, 'qty', NULL),
         if(o.invoice_number IS DISTINCT FROM n.invoice_number, 'invoice_number', NULL),
         if(o.projeto IS DISTINCT FROM n.projeto, 'projeto', NULL))) AS changed_columns,
       n.* EXCLUDE (fato_id, chave_negocio, salesdate, salestype, pn)
FROM load_incremental_warehouse n LEFT JOIN fsellout o USING (fato_id)
WHERE changed_columns IS DISTINCT FROM ''
