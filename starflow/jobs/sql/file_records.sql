-- uses: file_lines, header_names, missing_spellings
WITH bound AS (
  SELECT *, [if(list_contains(spellings, cell), NULL, cell)
             FOR cell IN [cells[list_position(header, name)] FOR name IN names]] AS v
  FROM file_lines, header_names, missing_spellings
  WHERE record_no > 0
)
SELECT delivered_on, feed, file_id, record_no, v[1] AS tier1_partnercode, v[2] AS distributor,
       v[3] AS tier2_partnercode, v[4] AS endcustomer_code, v[5] AS salesdate,
       v[6] AS invoice_number, v[7] AS pn, v[8] AS qty, v[9] AS salestype, v[10] AS product_type,
       v[11] AS tier2_partnerstate, v[12] AS tier2_partnercity, v[13] AS endcustomer_state,
       v[14] AS endcustomer_city, v[15] AS endcustomer_name, v[16] AS endcustomer_zipcode,
       v[17] AS branch, v[18] AS tier2_partnerzipcode, v[19] AS projeto, v[20] AS fiscal_week,
       v[21] AS lfd, len(cells) > len(header) AS is_malformed
FROM bound
