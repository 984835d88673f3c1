-- uses: clean_rows
WITH reports AS (
  SELECT DISTINCT ON (tier2_code, delivered_on) *,
         [tier2_partnername, tier2_partnerstate, tier2_partnercity] AS attributes
  FROM clean_rows
  WHERE tier2_code IS NOT NULL
  ORDER BY arrival_no DESC
), changes AS (
  SELECT * FROM reports
  QUALIFY attributes IS DISTINCT FROM
          lag(attributes) OVER (PARTITION BY tier2_code ORDER BY delivered_on)
)
SELECT tier2_code, (row_number() OVER history)::INTEGER AS version_no, tier2_partnername,
       tier2_partnerstate, tier2_partnercity, delivered_on AS valid_from,
       lead(delivered_on) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY tier2_code ORDER BY delivered_on)
