-- uses: logger_records, latest_cells
WITH newest AS (
    SELECT * EXCLUDE (file_id, line_no, logger_table)
    FROM logger_records
    QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY file_id DESC, line_no DESC) = 1
), cells AS (
    SELECT station, ts,
        if((station, ts) IN (SELECT (station, ts) FROM station_records), 'replaced', 'inserted') AS action,
        channel,
        CASE
            WHEN regexp_full_match(token, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(token AS DOUBLE))
            THEN TRY_CAST(token AS DOUBLE)
        END AS value
    FROM newest UNPIVOT INCLUDE NULLS (token FOR channel IN (COLUMNS(* EXCLUDE (station, ts))))
    UNION ALL
    SELECT station, ts, 'kept', channel, value FROM latest_cells ANTI JOIN newest USING (station, ts)
)
PIVOT cells ON channel IN (
    'rh_10ft', 'rh_20ft', 'bp_kpa_avg', 'airtc_20ft_avg', 'airtc_10ft_avg', 'wsms_20ft_avg', 'wsms_10ft_avg',
    'winddir_10ft_sd1_wvt', 'winddir_20ft_sd1_wvt', 'sup_avg', 'sdn_avg', 'lupco_avg', 'ldnco_avg', 'sm_5cm_avg',
    'sm_20cm_avg', 'sm_50cm_avg', 'tc_5cm_avg', 'tc_20cm_avg', 'tc_50cm_avg', 'tcdt', 'tcdt_avg', 'tcdt_max',
    'tcdt_min', 'tcdt_std', 'irsensor_nadir1_c_avg', 'ldnco', 'ldnco_max', 'ldnco_std', 'ldnco_min'
) USING first(value)
