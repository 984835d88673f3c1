-- uses: current_sales, stored_facts
WITH compared AS (
  SELECT chave_negocio, fato_id, concat_ws(',',
           if(c.salesdate IS DISTINCT FROM s.salesdate, 'salesdate', NULL),
           if(c.salestype IS DISTINCT FROM s.salestype, 'salestype', NULL),
           if(c.pn IS DISTINCT FROM s.pn, 'pn', NULL),
           if(c.qty IS DISTINCT FROM s.qty, 'qty', NULL),
           if(c.invoice_number IS DISTINCT FROM s.invoice_number, 'invoice_number', NULL),
           if(c.projeto IS DISTINCT FROM s.projeto, 'projeto', NULL)) AS differing
  FROM current_sales c LEFT JOIN stored_facts s USING (chave_negocio)
)
SELECT chave_negocio,
       if(fato_id IS NULL, 'insert', if(differing = '', 'unchanged', 'update')) AS load_action,
       fato_id, if(fato_id IS NULL, NULL, differing) AS changed_columns
FROM compared
