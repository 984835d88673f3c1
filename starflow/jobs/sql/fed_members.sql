-- uses: loadable_rows
SELECT table_name, natural_key, min(arrival_no) AS first_no
FROM (
  SELECT arrival_no, salesdate::VARCHAR AS dim_data, salestype AS dim_tipo_venda, pn AS dim_produto,
         cnpj_revenda AS drevenda, distributor AS ddistribuidor, chave_negocio AS fsellout
  FROM loadable_rows
) UNPIVOT (natural_key FOR table_name IN (COLUMNS(* EXCLUDE (arrival_no))))
GROUP BY ALL
