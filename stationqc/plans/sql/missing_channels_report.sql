-- uses: logger_headers
SELECT file_id, job, channel, station, file_name, names IS NOT NULL AS has_header
FROM logger_headers
JOIN (SELECT DISTINCT unnest(needed_by) AS job, channel FROM channels)
    ON names IS NULL OR NOT list_contains([lower(name) FOR name IN names], channel)
