-- uses: check_field_rules
SELECT * FROM check_field_rules WHERE rule = 'choice'
