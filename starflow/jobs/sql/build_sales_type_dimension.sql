-- uses: clean_rows
SELECT salestype, row_number() OVER (ORDER BY min(arrival_no)) AS tipo_venda_key
FROM clean_rows
GROUP BY salestype
