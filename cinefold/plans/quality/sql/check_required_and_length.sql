-- uses: check_field_rules
SELECT * FROM check_field_rules WHERE rule IN ('required', 'length')
