-- uses: decode_logger_lines
WITH cut AS (
    SELECT *, [trim(field, '"') FOR field IN string_split(line, ',')] AS fields FROM decode_logger_lines
)
SELECT *, CASE
    WHEN strftime(TRY_CAST(fields[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fields[1] AND length(fields[1]) = 19
    THEN TRY_CAST(fields[1] AS TIMESTAMP)
END AS ts
FROM cut
