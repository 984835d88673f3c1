WITH centred AS (
  SELECT fato_id, produto_key, qty, median(qty::DOUBLE) OVER product AS median_qty
  FROM fsellout
  WHERE qty > 0
  WINDOW product AS (PARTITION BY produto_key)
  QUALIFY count(*) OVER product >= 10
)
SELECT *, median(abs(qty - median_qty)) OVER (PARTITION BY produto_key) AS mad,
       (qty - median_qty) / greatest(mad, 1) AS score
FROM centred
QUALIFY score > 10
