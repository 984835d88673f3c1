-- uses: current_sales
SELECT year(salesdate)::INTEGER AS ano, month(salesdate)::INTEGER AS mes,
       member_type AS product_type, salestype, count(*) AS facts, sum(qty)::BIGINT AS units,
       count(DISTINCT pn) AS products
FROM current_sales
JOIN (SELECT pn, arg_min(product_type, arrival_no) AS member_type FROM loadable_rows GROUP BY pn)
  USING (pn)
GROUP BY ALL
