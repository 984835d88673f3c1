-- uses: current_sales
WITH lines AS (
  SELECT *, count(*) OVER (PARTITION BY pn) AS invoices
  FROM (
    SELECT DISTINCT dense_rank() OVER (ORDER BY distributor, invoice_number) AS invoice, pn
    FROM current_sales
    WHERE qty > 0 AND invoice_number IS NOT NULL
  )
)
SELECT a.pn AS pn_a, b.pn AS pn_b, count(*) AS invoices_both, a.invoices AS invoices_a,
       b.invoices AS invoices_b,
       count(*) * (SELECT max(invoice) FROM lines) / (a.invoices * b.invoices) AS lift
FROM lines a JOIN lines b ON a.invoice = b.invoice AND a.pn < b.pn
GROUP BY a.pn, b.pn, a.invoices, b.invoices
HAVING count(*) >= 3
