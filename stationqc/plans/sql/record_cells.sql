-- One row per record and channel, with its text and the number that this spells.
-- uses: channel_names
SELECT seq, station, ts, received_at, channel, is_met, is_direction, token,
    CASE
        WHEN regexp_full_match(token, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(token AS DOUBLE))
        THEN TRY_CAST(token AS DOUBLE)
    END AS value
FROM (
    FROM station_records
    UNPIVOT INCLUDE NULLS (token FOR channel IN (COLUMNS(* EXCLUDE (seq, station, ts, received_at))))
)
JOIN channel_names USING (channel)
