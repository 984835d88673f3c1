-- uses: clean_rows
SELECT pn, product_type, lfd_flag, row_number() OVER (ORDER BY arrival_no) AS produto_key
FROM (SELECT DISTINCT ON (pn) * FROM clean_rows ORDER BY arrival_no)
