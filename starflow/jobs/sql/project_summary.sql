SELECT projeto, sum(n)::BIGINT AS facts, sum(sold)::BIGINT AS units, count(*) AS products,
       min(earliest) AS first_sale, max(latest) AS last_sale,
       first(pn ORDER BY sold DESC, pn) AS top_pn, max(sold)::BIGINT AS top_units
FROM (
  SELECT projeto, pn, count(*) AS n, sum(qty) AS sold, min(salesdate) AS earliest,
         max(salesdate) AS latest
  FROM fsellout JOIN dim_data USING (data_key) JOIN dim_produto USING (produto_key)
  WHERE projeto IS NOT NULL
  GROUP BY ALL
)
GROUP BY projeto
