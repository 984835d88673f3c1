-- uses: loadable_rows, stored_facts
WITH versions AS (
  SELECT chave_negocio, delivered_on, count(*) AS copies,
         arg_max([salesdate::VARCHAR, salestype, pn, qty::VARCHAR, invoice_number, projeto],
                 arrival_no) AS sale
  FROM loadable_rows
  GROUP BY ALL
  UNION ALL
  SELECT chave_negocio, NULL, 0,
         [salesdate::VARCHAR, salestype, pn, qty::VARCHAR, invoice_number, projeto]
  FROM stored_facts
), steps AS (
  SELECT *, lag(sale) OVER (PARTITION BY chave_negocio ORDER BY delivered_on NULLS FIRST) AS held
  FROM versions
), ledger AS (
  SELECT delivered_on, coalesce(sum(copies), 0)::BIGINT AS loadable_rows,
         count(sale) FILTER (held IS NULL) AS inserted_keys,
         count(held) FILTER (held IS DISTINCT FROM sale) AS updated_keys,
         count(held) FILTER (held IS NOT DISTINCT FROM sale) AS unchanged_keys
  FROM (SELECT DISTINCT delivered_on FROM raw_rows) LEFT JOIN steps USING (delivered_on)
  GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM fsellout)
          + (sum(inserted_keys) OVER (ORDER BY delivered_on))::BIGINT AS facts_after
FROM ledger
