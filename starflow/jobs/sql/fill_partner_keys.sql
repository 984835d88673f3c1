-- uses: load_incremental_warehouse
SELECT fato_id, chave_negocio, coalesce(r.id, f.id_revenda) AS id_revenda,
       coalesce(d.id, f.id_dist) AS id_dist, versions IS NOT NULL AS is_filled
FROM load_incremental_warehouse f
LEFT JOIN current_sales USING (chave_negocio)
LEFT JOIN loaded_members r ON r.table_name = 'drevenda' AND r.natural_key = cnpj_revenda
LEFT JOIN loaded_members d ON d.table_name = 'ddistribuidor' AND d.natural_key = distributor
