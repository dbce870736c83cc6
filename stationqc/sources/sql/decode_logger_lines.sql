-- Each payload is cut into UTF-16 code units, which become characters, which become lines.
WITH units AS (
    SELECT file_id, file_name, starts_with(hex(payload), 'FEFF') AS big_endian,
        unnest(regexp_extract_all(hex(payload), '....')) AS digits,
        unnest(range(octet_length(payload) // 2)) AS place
    FROM logger_files
), codes AS (
    SELECT file_id, file_name, place, ('0x' || if(big_endian, digits, digits[3:4] || digits[1:2]))::INTEGER AS code
    FROM units
    WHERE place > 0 OR digits NOT IN ('FEFF', 'FFFE')
), letters AS (
    SELECT file_id, file_name, place, CASE
        WHEN code // 1024 = 54 AND lead(code) OVER w // 1024 = 55
            THEN chr(65536 + code % 1024 * 1024 + lead(code) OVER w % 1024)
        WHEN code // 1024 = 55 AND lag(code) OVER w // 1024 = 54 THEN ''
        WHEN code // 1024 IN (54, 55) THEN chr(65533)
        ELSE chr(code)
    END AS letter
    FROM codes
    WINDOW w AS (PARTITION BY file_id ORDER BY place)
), texts AS (
    SELECT file_id, file_name, regexp_split_to_array(string_agg(letter, '' ORDER BY place), '\r?\n') AS lines
    FROM letters
    GROUP BY file_id, file_name
), numbered AS (
    SELECT file_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no, len(lines) AS n_lines
    FROM texts
)
SELECT file_id, line_no, file_name, if(line LIKE '"%"', line[2:-2], line) AS line
FROM numbered
WHERE line_no < n_lines OR line <> ''
