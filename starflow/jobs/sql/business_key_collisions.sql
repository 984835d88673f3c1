-- uses: loadable_rows
SELECT delivered_on, chave_negocio, count(*) AS row_count,
       count(DISTINCT [salestype, cnpj_revenda]) AS distinct_lines,
       min(qty) * (distinct_lines - 1) AS lost_units,
       arg_max(salestype, arrival_no) AS kept_salestype,
       arg_max(cnpj_revenda, arrival_no) AS kept_reseller
FROM loadable_rows
GROUP BY delivered_on, chave_negocio
HAVING distinct_lines > 1
