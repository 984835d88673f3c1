-- uses: clean_rows, quarantine_unloadable_rows
SELECT * FROM clean_rows ANTI JOIN quarantine_unloadable_rows USING (feed, row_id)
