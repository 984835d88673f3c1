-- uses: current_sales
WITH returns AS (
  SELECT cnpj_revenda, pn, salesdate AS returned_on, (-sum(qty))::BIGINT AS returned_units
  FROM current_sales WHERE qty < 0 GROUP BY ALL
), purchases AS (
  SELECT cnpj_revenda, pn, salesdate AS sold_on, sum(qty)::BIGINT AS sold_units
  FROM current_sales WHERE qty > 0 GROUP BY ALL
)
SELECT r.*, sold_on, sold_units, (returned_on - sold_on)::INTEGER AS days_held
FROM returns r
ASOF LEFT JOIN purchases p ON r.cnpj_revenda = p.cnpj_revenda AND r.pn = p.pn
                          AND returned_on >= sold_on
