-- uses: backup_dimension_snapshots, loaded_members
SELECT table_name, member_key AS batch_key, natural_key, id AS warehouse_key,
       CASE is_new WHEN true THEN 'new' WHEN false THEN 'stored' ELSE 'unloaded' END AS status
FROM backup_dimension_snapshots
JOIN (VALUES ('Ddata', 'dim_data'), ('Dtipovenda', 'dim_tipo_venda'), ('Dproduto', 'dim_produto'),
             ('Drevenda', 'drevenda'), ('Ddistribuidor', 'ddistribuidor'))
  AS names(dataset, table_name) USING (dataset)
LEFT JOIN loaded_members USING (table_name, natural_key)
