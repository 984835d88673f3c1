-- uses: clean_rows
WITH days AS (
  SELECT cnpj_revenda, salesdate, count(*) AS n,
         salesdate - lag(salesdate) OVER (PARTITION BY cnpj_revenda ORDER BY salesdate) AS pause
  FROM clean_rows
  WHERE cnpj_revenda IS NOT NULL AND qty > 0
  GROUP BY cnpj_revenda, salesdate
)
SELECT cnpj_revenda, spell_start, max(salesdate) AS spell_end, sum(n)::BIGINT AS row_count
FROM (
  SELECT *, max(if(pause <= 14, NULL, salesdate))
              OVER (PARTITION BY cnpj_revenda ORDER BY salesdate) AS spell_start
  FROM days
)
GROUP BY ALL
