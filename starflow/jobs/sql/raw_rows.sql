SELECT feed, row_id, delivered_on,
       row_number() OVER (ORDER BY delivered_on, feed = 'MOB', row_id) AS arrival_no,
       tier1_partnercode, distributor, tier2_partnercode, endcustomer_code, salesdate,
       invoice_number, pn, qty, salestype, product_type, tier2_partnerstate, tier2_partnercity,
       endcustomer_state, endcustomer_city, endcustomer_name, endcustomer_zipcode, branch,
       tier2_partnerzipcode, projeto, fiscal_week, lfd
FROM (SELECT 'MON' AS feed, * FROM feed_mon UNION ALL BY NAME SELECT 'MOB' AS feed, * FROM feed_mob)
