-- uses: current_sales
WITH shares AS (
  SELECT tier2_partnerstate AS estado, product_type, distributor, sum(qty)::BIGINT AS units,
         count(DISTINCT cnpj_revenda) AS resellers,
         units / sum(sum(qty)) OVER (PARTITION BY tier2_partnerstate, product_type) AS unit_share
  FROM current_sales
  WHERE qty > 0
  GROUP BY tier2_partnerstate, product_type, distributor
)
SELECT *, (rank() OVER (market ORDER BY units DESC))::INTEGER AS share_rank,
       sum(unit_share * unit_share) OVER market AS concentration
FROM shares
WINDOW market AS (PARTITION BY estado, product_type)
