-- uses: current_sales
WITH purchases AS (
  SELECT *, date_trunc('month', min(salesdate) OVER (PARTITION BY cnpj_revenda))::DATE
              AS cohort_month
  FROM current_sales
  WHERE qty > 0
), cohorts AS (
  SELECT cohort_month, count(DISTINCT cnpj_revenda) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, salesdate)::INTEGER AS months_since,
       cohort_size, count(DISTINCT cnpj_revenda) AS active_resellers, sum(qty)::BIGINT AS units,
       active_resellers / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
