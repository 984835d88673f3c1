-- uses: stored_facts
WITH named AS (
  SELECT *, '_' || coalesce(invoice_number, 'nan') || '_' || pn || '_'
              || strftime(salesdate, '%Y%m%d') || '_' || qty AS tail,
         if(suffix(chave_negocio, tail), left(chave_negocio, -length(tail)), NULL) AS distributor
  FROM stored_facts
)
SELECT fato_id, chave_negocio, distributor, coalesce(ddist_key, id_dist) AS id_dist,
       CASE WHEN distributor IS NULL THEN 'unreadable' WHEN ddist_key IS NULL THEN 'unmatched'
            ELSE 'filled' END AS status
FROM named LEFT JOIN ddistribuidor ON nome_distribuidor = distributor
