SELECT month_start, product_type,
       (row_number() OVER (market ORDER BY units DESC, pn))::INTEGER AS sales_rank, pn, units,
       units / sum(units) OVER market AS unit_share
FROM (
  SELECT date_trunc('month', salesdate)::DATE AS month_start, product_type, pn,
         sum(qty)::BIGINT AS units
  FROM fsellout JOIN dim_data USING (data_key) JOIN dim_produto USING (produto_key)
  GROUP BY ALL
)
WHERE units > 0
WINDOW market AS (PARTITION BY month_start, product_type)
QUALIFY sales_rank <= 10
