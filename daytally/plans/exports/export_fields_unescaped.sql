SELECT line_no, len(fields)::INT AS field_count, fields
FROM export_fields
WHERE source = 'user_profile_lines'
