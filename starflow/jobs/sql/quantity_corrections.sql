SELECT regexp_replace(chave_negocio, '_[^_]*$', '') AS line_key, count(*) AS facts,
       sum(qty)::BIGINT AS stored_units, max(fato_id) AS latest_fato_id,
       arg_max(qty, fato_id) AS latest_qty, stored_units - latest_qty AS excess_units
FROM fsellout
WHERE invoice_number IS NOT NULL AND contains(chave_negocio, '_')
GROUP BY line_key
HAVING facts > 1
