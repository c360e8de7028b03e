-- Daily statistics per reach, issue and UTC day, with the summed daily average.
WITH latest_st AS (
    SELECT * EXCLUDE (last_landed) FROM (
        SELECT s.*, max(landed_at) OVER (PARTITION BY reach_id, issue_date) AS last_landed
        FROM forecast_stats s
    ) WHERE landed_at = last_landed
),
st AS (
    SELECT DISTINCT ON (reach_id, issue_date, valid_time) * FROM latest_st
),
day_stats AS (
    SELECT reach_id, issue_date, DATE '1970-01-01' + CAST(floor(epoch_us(valid_time) / 86400000000) AS INTEGER) AS date,
           max((CASE WHEN flow_max_m3s * 3600 < 0 THEN 0.0 ELSE flow_max_m3s * 3600 END)) * 24 AS flow_max_m3d,
           avg((CASE WHEN flow_75p_m3s * 3600 < 0 THEN 0.0 ELSE flow_75p_m3s * 3600 END)) * 24 AS flow_75p_m3d,
           sum((CASE WHEN flow_avg_m3s * 3600 < 0 THEN 0.0 ELSE flow_avg_m3s * 3600 END)) * 24 AS flow_avg_m3d,
           avg((CASE WHEN flow_25p_m3s * 3600 < 0 THEN 0.0 ELSE flow_25p_m3s * 3600 END)) * 24 AS flow_25p_m3d,
           min((CASE WHEN flow_min_m3s * 3600 < 0 THEN 0.0 ELSE flow_min_m3s * 3600 END)) * 24 AS flow_min_m3d,
           CAST(count(*) AS INTEGER) AS n_samples
    FROM st
    WHERE flow_max_m3s IS NOT NULL AND NOT isnan(flow_max_m3s) AND flow_75p_m3s IS NOT NULL AND NOT isnan(flow_75p_m3s) AND flow_avg_m3s IS NOT NULL AND NOT isnan(flow_avg_m3s)
      AND flow_25p_m3s IS NOT NULL AND NOT isnan(flow_25p_m3s) AND flow_min_m3s IS NOT NULL AND NOT isnan(flow_min_m3s)
    GROUP BY ALL
)
SELECT * FROM day_stats
