-- Monthly empirical flow distribution curves of observed stations and simulated reaches.
WITH obs_req AS (
    SELECT DISTINCT station_id FROM stations
),
flow_files AS (
    SELECT DISTINCT source_file FROM observed_flow WHERE suffix(source_file, 'FLOW_cmd.csv')
),
file_matches AS (
    SELECT f.source_file, q.station_id
    FROM flow_files f JOIN obs_req q ON starts_with(f.source_file, q.station_id)
),
owned AS (
    SELECT m.*, length(station_id) = max(length(station_id)) OVER (PARTITION BY source_file) AS longest
    FROM file_matches m
),
chosen AS (
    SELECT station_id, min(source_file) AS source_file FROM owned WHERE longest GROUP BY station_id
),
obs AS (
    SELECT station_id, source_file, date, flow_cmd, qualifier, downloaded_on FROM (
        SELECT c.station_id, o.source_file, o.date, o.flow_cmd, o.qualifier, o.downloaded_on,
               row_number() OVER (PARTITION BY c.station_id, o.date ORDER BY o.downloaded_on DESC) AS rn
        FROM observed_flow o JOIN chosen c ON o.source_file = c.source_file
    ) WHERE rn = 1
),
hist AS (
    SELECT 'observed' AS series_kind, station_id AS series_id, month(date) AS month, flow_cmd / 86400 AS flow_m3s
    FROM obs WHERE flow_cmd IS NOT NULL AND NOT isnan(flow_cmd)
    UNION ALL
    SELECT 'simulated', CAST(reach_id AS VARCHAR), month(date), flow_m3s
    FROM simulated_flow WHERE flow_m3s IS NOT NULL AND NOT isnan(flow_m3s)
),
knot_counts AS (
    SELECT series_kind, series_id, month, flow_m3s, count(*) AS n FROM hist GROUP BY ALL
),
curves AS (
    SELECT series_kind, series_id, CAST(month AS INTEGER) AS month, flow_m3s,
           CAST(sum(n) OVER (PARTITION BY series_kind, series_id, month ORDER BY flow_m3s
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(n) OVER (PARTITION BY series_kind, series_id, month) AS DOUBLE) AS cdf
    FROM knot_counts
)
SELECT * FROM curves
