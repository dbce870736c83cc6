-- uses: channel_gap_runs
SELECT channel, max_gap, coalesce(sum(slots), 0)::BIGINT AS missing_slots,
    count(*) FILTER (slots <= max_gap AND place IN ('inner', 'trailing')) AS filled_gaps,
    coalesce(sum(slots) FILTER (slots <= max_gap AND place IN ('inner', 'trailing')), 0)::BIGINT AS filled_slots,
    filled_slots / nullif(missing_slots, 0) AS filled_share
FROM (SELECT channel, unnest([6, 12, 17, 144, 432]) AS max_gap FROM channel_names WHERE is_met)
LEFT JOIN channel_gap_runs USING (channel)
GROUP BY channel, max_gap
