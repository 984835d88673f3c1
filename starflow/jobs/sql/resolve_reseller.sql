-- uses: consolidate_feeds
WITH bare AS (
  SELECT feed, row_id,
         [if(regexp_full_match(cell, '[\s\v./-]*'), NULL, regexp_replace(cell, '[./-]', '', 'g'))
          FOR cell IN [tier1_partnercode, tier2_partnercode, endcustomer_code]] AS codes
  FROM consolidate_feeds
)
SELECT feed, row_id,
       repeat('0', 14 - length(codes[1])) || codes[1] AS tier1_code,
       repeat('0', 14 - length(codes[2])) || codes[2] AS tier2_code,
       codes[3] AS end_customer_code,
       coalesce(tier2_code, end_customer_code, tier1_code) AS cnpj_revenda,
       CASE WHEN codes[2] IS NOT NULL THEN 'tier2'
            WHEN codes[3] IS NOT NULL THEN 'end_customer'
            WHEN codes[1] IS NOT NULL THEN 'tier1' END AS taken_from
FROM bare
