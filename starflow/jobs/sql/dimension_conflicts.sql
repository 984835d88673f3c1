-- uses: clean_rows
WITH statements AS (
  SELECT arrival_no, unnest(['dim_data', 'dim_produto', 'ddistribuidor']) AS table_name,
         unnest([salesdate::VARCHAR, pn, distributor]) AS natural_key,
         unnest([fiscal_week, product_type, tier1_code]) AS stated
  FROM clean_rows
)
SELECT table_name, natural_key, count(DISTINCT [stated]) AS distinct_values, kept_value,
       count(*) FILTER (stated IS DISTINCT FROM kept_value) AS overruled_rows
FROM (
  SELECT *, first_value(stated) OVER (PARTITION BY table_name, natural_key ORDER BY arrival_no)
              AS kept_value
  FROM statements
  WHERE natural_key IS NOT NULL
)
GROUP BY ALL
HAVING distinct_values > 1
