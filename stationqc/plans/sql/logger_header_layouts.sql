-- uses: logger_headers
SELECT station, coalesce(array_to_string(names, ','), '') AS column_names,
    coalesce(len(names), 0)::INTEGER AS n_columns,
    count(*) AS files, min(received_at) AS first_received, max(received_at) AS last_received
FROM logger_headers
GROUP BY ALL
