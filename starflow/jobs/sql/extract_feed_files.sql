-- uses: file_records, check_feed_files
SELECT * EXCLUDE (is_malformed)
FROM file_records
WHERE delivered_on IN (SELECT delivered_on FROM check_feed_files WHERE status = 'ok')
