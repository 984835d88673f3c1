-- uses: clean_rows
SELECT * EXCLUDE (arrival_no) FROM clean_rows
