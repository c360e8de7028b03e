-- Quantile-mapped member values (1-52) of every resolved station, by as-of joins on the curves.
WITH latest_ens AS (
    SELECT * EXCLUDE (last_landed) FROM (
        SELECT e.*, max(landed_at) OVER (PARTITION BY reach_id, issue_date) AS last_landed
        FROM forecast_ensembles e
    ) WHERE landed_at = last_landed
),
steps AS (
    SELECT DISTINCT ON (reach_id, issue_date, valid_time) * FROM latest_ens
),
cells AS (
    UNPIVOT steps ON COLUMNS('^ensemble_[0-9][0-9]_m3s$') INTO NAME col VALUE flow
),
members AS (
    SELECT reach_id, issue_date, valid_time, landed_at, CAST(substr(col, 10, 2) AS INTEGER) AS member, flow
    FROM cells
),
complete AS (
    SELECT reach_id, issue_date, valid_time
    FROM members
    WHERE member <= 51 AND NOT isnan(flow)
    GROUP BY reach_id, issue_date, valid_time
    HAVING count(DISTINCT member) = 51
),
req AS (
    SELECT DISTINCT station_id FROM stations
),
reg AS (
    SELECT DISTINCT station_id, reach_id FROM reach_registry WHERE station_id IN (SELECT station_id FROM req)
),
sw_first AS (
    SELECT station_id, catalog_row, dbkey, latitude, longitude FROM (
        SELECT c.*, row_number() OVER (PARTITION BY station_id ORDER BY catalog_row) AS rn
        FROM station_catalog c
        WHERE category = 'SW' AND station_id IN (SELECT station_id FROM req)
    ) WHERE rn = 1
),
lookup AS (
    SELECT station_id, latitude, longitude FROM sw_first
    WHERE station_id NOT IN (SELECT station_id FROM reach_registry)
),
dist AS (
    SELECT l.station_id, r.reach_id,
           CAST(round(2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(r.latitude - l.latitude) / 2), 2)
               + cos(radians(l.latitude)) * cos(radians(r.latitude))
                 * pow(sin(radians(r.longitude - l.longitude) / 2), 2)))) * 1000) AS BIGINT) AS metres
    FROM lookup l CROSS JOIN reaches r
    WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
),
nearest AS (
    SELECT station_id, reach_id, metres / 1000.0 AS distance_km FROM (
        SELECT d.*, row_number() OVER (PARTITION BY station_id ORDER BY metres, reach_id) AS rn
        FROM dist d WHERE metres <= 10000
    ) WHERE rn = 1
),
resolution AS (
    SELECT q.station_id,
           CASE WHEN g.reach_id IS NOT NULL THEN 'registry'
                WHEN f.station_id IS NULL THEN 'no_location'
                WHEN n.reach_id IS NULL THEN 'no_reach'
                ELSE 'nearest' END AS status,
           coalesce(g.reach_id, n.reach_id) AS reach_id,
           CASE WHEN g.reach_id IS NULL THEN n.distance_km END AS distance_km
    FROM req q
    LEFT JOIN reg g ON g.station_id = q.station_id
    LEFT JOIN sw_first f ON f.station_id = q.station_id
    LEFT JOIN nearest n ON n.station_id = q.station_id
),
resolved AS (
    SELECT station_id, reach_id FROM resolution WHERE status IN ('registry', 'nearest')
),
obs_req AS (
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
),
vals AS (
    SELECT r.station_id, m.reach_id, m.issue_date, m.valid_time, m.member, m.flow AS x,
           CAST(month(DATE '1970-01-01' + CAST(floor(epoch_us(m.valid_time) / 86400000000) AS INTEGER)) AS INTEGER) AS month
    FROM members m JOIN resolved r ON r.reach_id = m.reach_id
),
sim_knots AS (
    SELECT CAST(series_id AS BIGINT) AS reach_id, month, flow_m3s AS kx, cdf AS kp,
           count(*) OVER (PARTITION BY series_id, month) AS n
    FROM curves WHERE series_kind = 'simulated'
),
obs_knots AS (
    SELECT series_id AS station_id, month, flow_m3s AS kx, cdf AS kp,
           count(*) OVER (PARTITION BY series_id, month) AS n
    FROM curves WHERE series_kind = 'observed'
),
lo1 AS (
    SELECT v.*, s.kx AS lo_x, s.kp AS lo_p, s.n AS sim_n
    FROM vals v ASOF LEFT JOIN sim_knots s ON v.reach_id = s.reach_id AND v.month = s.month AND v.x >= s.kx
),
hi1 AS (
    SELECT l.*, s.kx AS hi_x, s.kp AS hi_p, s.n AS sim_n2
    FROM lo1 l ASOF LEFT JOIN sim_knots s ON l.reach_id = s.reach_id AND l.month = s.month AND l.x < s.kx
),
prob AS (
    SELECT h.*,
           CASE WHEN isnan(x) THEN CAST('NaN' AS DOUBLE)
                WHEN lo_x IS NULL THEN hi_p
                WHEN hi_x IS NULL THEN 1.0
                WHEN lo_x = x THEN lo_p
                ELSE lo_p + (x - lo_x) * (hi_p - lo_p) / (hi_x - lo_x) END AS p,
           coalesce(sim_n, sim_n2, 0) >= 2 AS sim_ok
    FROM hi1 h
),
lo2 AS (
    SELECT q.*, o.kx AS lo2_x, o.kp AS lo2_p, o.n AS obs_n
    FROM prob q ASOF LEFT JOIN obs_knots o ON q.station_id = o.station_id AND q.month = o.month AND q.p >= o.kp
),
hi2 AS (
    SELECT l.*, o.kx AS hi2_x, o.kp AS hi2_p, o.n AS obs_n2
    FROM lo2 l ASOF LEFT JOIN obs_knots o ON l.station_id = o.station_id AND l.month = o.month AND l.p < o.kp
),
obs_any AS (
    SELECT DISTINCT station_id, month, n FROM obs_knots
),
mapped AS (
    SELECT h.*,
           CASE WHEN isnan(p) THEN CAST('NaN' AS DOUBLE)
                WHEN lo2_x IS NULL THEN hi2_x
                WHEN hi2_x IS NULL THEN lo2_x
                WHEN lo2_p = p THEN lo2_x
                ELSE lo2_x + (p - lo2_p) * (hi2_x - lo2_x) / (hi2_p - lo2_p) END AS y,
           sim_ok AND coalesce(a.n, 0) >= 2 AS ok
    FROM hi2 h LEFT JOIN obs_any a ON a.station_id = h.station_id AND a.month = h.month
)
SELECT station_id, reach_id, issue_date, valid_time, member,
       CASE WHEN ok THEN y ELSE x END AS flow_m3s, ok AS bias_corrected
FROM mapped
