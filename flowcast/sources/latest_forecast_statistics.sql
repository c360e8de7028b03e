-- Per-timestep statistics of each series' latest landing, values as stored.
WITH latest_st AS (
    SELECT * EXCLUDE (last_landed) FROM (
        SELECT s.*, max(landed_at) OVER (PARTITION BY reach_id, issue_date) AS last_landed
        FROM forecast_stats s
    ) WHERE landed_at = last_landed
),
st AS (
    SELECT DISTINCT ON (reach_id, issue_date, valid_time) * FROM latest_st
)
SELECT reach_id, issue_date, valid_time, flow_max_m3s, flow_75p_m3s, flow_avg_m3s, flow_25p_m3s, flow_min_m3s, high_res_m3s, landed_at FROM st
