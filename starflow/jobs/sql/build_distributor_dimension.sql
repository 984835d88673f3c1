-- uses: clean_rows
SELECT distributor AS nome_distribuidor, tier1_code AS cnpj_distribuidor,
       row_number() OVER (ORDER BY arrival_no) AS ddist_key
FROM (SELECT DISTINCT ON (distributor) * FROM clean_rows ORDER BY arrival_no)
