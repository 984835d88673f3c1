WITH products AS (
  SELECT produto_key, pn, coalesce(sum(qty), 0)::BIGINT AS units
  FROM dim_produto LEFT JOIN fsellout USING (produto_key)
  GROUP BY ALL
), ranked AS (
  SELECT produto_key, row_number() OVER best_first AS sales_rank,
         sum(units) OVER best_first AS so_far, sum(units) OVER () AS total
  FROM products
  WHERE units > 0
  WINDOW best_first AS (ORDER BY units DESC, produto_key)
)
SELECT products.*, sales_rank, so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - units) < 80 * total THEN 'A'
            WHEN 100 * (so_far - units) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM products LEFT JOIN ranked USING (produto_key)
