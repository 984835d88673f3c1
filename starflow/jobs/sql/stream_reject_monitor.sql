-- uses: consolidate_feeds, quarantine_filtered_rows
SELECT date_trunc('week', c.delivered_on)::DATE - 7 * weeks_back::INTEGER AS window_start,
       distributor, count(*) AS row_count, count(reason) AS dropped_rows,
       count(*) FILTER (reason = 'date') AS bad_dates, dropped_rows / row_count AS dropped_share,
       row_count >= 20 AND 5 * dropped_rows > row_count AS is_alert
FROM consolidate_feeds c LEFT JOIN quarantine_filtered_rows USING (feed, row_id),
     range(4) AS windows(weeks_back)
GROUP BY window_start, distributor
