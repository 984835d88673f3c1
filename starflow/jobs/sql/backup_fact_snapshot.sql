-- uses: transform_star
SELECT * EXCLUDE (feed, row_id) FROM transform_star
