-- uses: stored_members, fed_members
SELECT *, false AS is_new FROM stored_members
UNION ALL
SELECT table_name, natural_key,
       coalesce(last_id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY first_no), true
FROM fed_members
ANTI JOIN stored_members USING (table_name, natural_key)
LEFT JOIN (SELECT table_name, max(id) AS last_id FROM stored_members GROUP BY 1) USING (table_name)
