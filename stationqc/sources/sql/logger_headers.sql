-- uses: logger_fields
SELECT file_id, file_name, received_at,
    string_split(split_part(file_name, '.', 1), '_')[1] AS station,
    string_split(split_part(file_name, '.', 1), '_')[2] AS logger_table,
    names
FROM logger_files
LEFT JOIN (
    SELECT file_id, arg_min(fields, line_no) AS names
    FROM logger_fields
    WHERE line_no <= 2 AND fields[1] = 'TIMESTAMP'
    GROUP BY file_id
) USING (file_id)
