-- uses: clean_rows
SELECT salesdate, fiscal_week AS semana_fiscal, day(salesdate)::INTEGER AS dia,
       month(salesdate)::INTEGER AS mes, year(salesdate)::INTEGER AS ano,
       row_number() OVER (ORDER BY arrival_no) AS data_key
FROM (SELECT DISTINCT ON (salesdate) * FROM clean_rows ORDER BY arrival_no)
