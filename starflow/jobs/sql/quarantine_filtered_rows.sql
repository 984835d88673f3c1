-- uses: raw_rows, normalize_dates
WITH judged AS (
  SELECT r.*, list_filter([
           if(d.salesdate IS NOT NULL, NULL, 'date'),
           if(salestype IN ('Sellout', 'Seltru'), NULL, 'sales_type'),
           if(distributor = 'NAGEM_BRANDSHOP', 'distributor', NULL),
           if(product_type IN ('MON', 'LFD', 'MOBILE', 'TABLET', 'NOTE PC'), NULL, 'product_type')
         ], lambda failure: failure IS NOT NULL) AS failures
  FROM raw_rows r JOIN normalize_dates d USING (feed, row_id)
)
SELECT feed, row_id, delivered_on, failures[1] AS reason,
       CASE reason WHEN 'date' THEN salesdate WHEN 'sales_type' THEN salestype
                   WHEN 'distributor' THEN distributor ELSE product_type END AS bad_value,
       len(failures)::INTEGER AS failed_rules
FROM judged
WHERE len(failures) > 0
