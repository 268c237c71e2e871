-- uses: check_relationships
SELECT * FROM check_relationships
