-- uses: current_sales
SELECT left(cnpj_revenda, 8) AS company_root, count(DISTINCT cnpj_revenda) AS branches,
       count(DISTINCT distributor) AS distributors, count(*) AS sale_count,
       sum(qty)::BIGINT AS units, max(salesdate) AS last_sale,
       first(cnpj_revenda ORDER BY branch_units DESC, cnpj_revenda) AS main_branch
FROM (SELECT *, sum(qty) OVER (PARTITION BY cnpj_revenda) AS branch_units FROM current_sales)
WHERE regexp_full_match(cnpj_revenda, '\d{14}')
GROUP BY ALL
