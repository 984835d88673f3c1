-- uses: loaded_members
SELECT *, false AS is_new FROM dim_produto
UNION ALL
SELECT id, pn, product_type, lfd_flag, true
FROM (SELECT DISTINCT ON (pn) * FROM loadable_rows ORDER BY arrival_no)
JOIN loaded_members ON table_name = 'dim_produto' AND natural_key = pn AND is_new
