-- uses: logger_headers
WITH judged AS (
    SELECT file_id, line_no, line, CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN line = '' THEN 'empty'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
    END AS reason
    FROM logger_fields
    JOIN logger_headers USING (file_id)
    WHERE line_no >= 5
)
SELECT file_id, line_no, reason, reason NOT LIKE 'too%' AS dropped, line
FROM judged
WHERE reason IS NOT NULL
