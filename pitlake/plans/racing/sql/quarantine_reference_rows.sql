-- uses: checked_entity_rows
SELECT * FROM checked_entity_rows WHERE len(failed_rules) > 0
