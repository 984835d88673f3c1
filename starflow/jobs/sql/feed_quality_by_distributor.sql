-- uses: coerce_quantity, normalize_dates, resolve_reseller
SELECT distributor, count(*) AS row_count, count(*) FILTER (date_form = 'invalid') AS bad_dates,
       count(*) FILTER (defaulted) AS defaulted_quantities,
       count(*) - count(invoice_number) AS missing_invoices,
       count(*) - count(pn) AS missing_products, count(*) - count(tier2_code) AS missing_resellers,
       count(invoice_number || pn || tier2_code) FILTER (date_form <> 'invalid' AND NOT defaulted)
         / count(*) AS sound_share
FROM consolidate_feeds
JOIN coerce_quantity USING (feed, row_id)
JOIN normalize_dates USING (feed, row_id)
JOIN resolve_reseller USING (feed, row_id)
GROUP BY distributor
