-- uses: loadable_rows
SELECT salesdate, distributor, count(*) AS sale_count, sum(qty)::BIGINT AS units,
       (-sum(least(qty, 0)))::BIGINT AS returned_units
FROM (SELECT DISTINCT salesdate, distributor, chave_negocio, qty FROM loadable_rows)
GROUP BY ALL
