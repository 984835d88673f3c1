-- uses: current_sales
SELECT *, (sum(new_units) OVER (PARTITION BY month_start ORDER BY first_delivered_on))::BIGINT
            AS units_so_far
FROM (
  SELECT date_trunc('month', salesdate)::DATE AS month_start, first_delivered_on,
         count(*) AS new_sales, sum(qty)::BIGINT AS new_units,
         count(*) FILTER (first_delivered_on - salesdate > 7) AS late_sales,
         max(first_delivered_on - salesdate)::INTEGER AS max_delay_days
  FROM current_sales ANTI JOIN fsellout USING (chave_negocio)
  GROUP BY ALL
)
