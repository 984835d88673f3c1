-- uses: current_sales, load_incremental_warehouse
WITH facts AS (
  SELECT f.*, end_customer_code,
         if(regexp_full_match(end_customer_code, '\d{14}'), left(end_customer_code, 8), NULL) AS root,
         translate(trim(f.pn, ' ' || chr(160)),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
  FROM load_incremental_warehouse f LEFT JOIN current_sales USING (chave_negocio)
), listed AS (
  SELECT *,
         (SELECT list(DISTINCT m.id_cf_raiz) FROM customer_master m WHERE cnpj_raiz = root) AS roots,
         coalesce(
           (SELECT list(DISTINCT m.id_skus) FROM sku_master m WHERE m.pn = facts.pn),
           (SELECT list(DISTINCT m.id_skus) FROM sku_master m
            WHERE folded = translate(trim(m.pn, ' ' || chr(160)),
                                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
         ) AS skus
  FROM facts
)
SELECT fato_id, chave_negocio, produto_key, coalesce(list_min(roots), id_cf_raiz) AS id_cf_raiz,
       coalesce(list_min(skus), id_skus) AS id_skus,
       CASE WHEN len(roots) = 1 THEN 'filled' WHEN len(roots) > 1 THEN 'ambiguous'
            WHEN end_customer_code IS NULL THEN 'unknown' WHEN root IS NULL THEN 'not_a_company'
            ELSE 'unlisted' END AS customer_status,
       CASE WHEN len(skus) = 1 THEN 'filled' WHEN len(skus) > 1 THEN 'ambiguous'
            ELSE 'unlisted' END AS sku_status
FROM listed
