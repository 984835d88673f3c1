SELECT *
FROM (
  SELECT staged_id, unnest(['chave_negocio', 'invoice_number', 'projeto', 'qty']) AS column_name,
         unnest([length(chave_negocio), length(invoice_number), length(projeto), qty]) AS measured,
         unnest([255, 50, 50, if(qty < 0, -2147483648, 2147483647)])::BIGINT AS allowed
  FROM fsellout_staging
)
WHERE if(allowed < 0, measured < allowed, measured > allowed)
