-- uses: publish_star_to_database
SELECT * EXCLUDE (with_project) FROM publish_star_to_database
