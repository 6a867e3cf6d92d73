SELECT file_id, line_no, line_text, reason
FROM ($shared/parsed_lines)
WHERE reason IS NOT NULL
