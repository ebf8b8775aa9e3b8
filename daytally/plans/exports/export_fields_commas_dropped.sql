SELECT line_no, len(fields)::INT AS field_count, fields
FROM (SELECT line_no, string_split(replace(line, '\,', ''), ',') AS fields FROM user_lines)
