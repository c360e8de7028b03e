-- The bias-corrected daily forecast of every resolved station, from as-of mapped members and statistics.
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
latest_st AS (
    SELECT * EXCLUDE (last_landed) FROM (
        SELECT s.*, max(landed_at) OVER (PARTITION BY reach_id, issue_date) AS last_landed
        FROM forecast_stats s
    ) WHERE landed_at = last_landed
),
st AS (
    SELECT DISTINCT ON (reach_id, issue_date, valid_time) * FROM latest_st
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
m_vals AS (
    SELECT r.station_id, m.reach_id, m.issue_date, m.valid_time, m.member, m.flow AS x,
           CAST(month(DATE '1970-01-01' + CAST(floor(epoch_us(m.valid_time) / 86400000000) AS INTEGER)) AS INTEGER) AS month
    FROM members m JOIN resolved r ON r.reach_id = m.reach_id
),
m_lo1 AS (
    SELECT v.*, s.kx AS lo_x, s.kp AS lo_p, s.n AS sim_n
    FROM m_vals v ASOF LEFT JOIN sim_knots s ON v.reach_id = s.reach_id AND v.month = s.month AND v.x >= s.kx
),
m_hi1 AS (
    SELECT l.*, s.kx AS hi_x, s.kp AS hi_p, s.n AS sim_n2
    FROM m_lo1 l ASOF LEFT JOIN sim_knots s ON l.reach_id = s.reach_id AND l.month = s.month AND l.x < s.kx
),
m_prob AS (
    SELECT h.*,
           CASE WHEN isnan(x) THEN CAST('NaN' AS DOUBLE)
                WHEN lo_x IS NULL THEN hi_p
                WHEN hi_x IS NULL THEN 1.0
                WHEN lo_x = x THEN lo_p
                ELSE lo_p + (x - lo_x) * (hi_p - lo_p) / (hi_x - lo_x) END AS p,
           coalesce(sim_n, sim_n2, 0) >= 2 AS sim_ok
    FROM m_hi1 h
),
m_lo2 AS (
    SELECT q.*, o.kx AS lo2_x, o.kp AS lo2_p, o.n AS obs_n
    FROM m_prob q ASOF LEFT JOIN obs_knots o ON q.station_id = o.station_id AND q.month = o.month AND q.p >= o.kp
),
m_hi2 AS (
    SELECT l.*, o.kx AS hi2_x, o.kp AS hi2_p, o.n AS obs_n2
    FROM m_lo2 l ASOF LEFT JOIN obs_knots o ON l.station_id = o.station_id AND l.month = o.month AND l.p < o.kp
),
m_obs_any AS (
    SELECT DISTINCT station_id, month, n FROM obs_knots
),
m_mapped AS (
    SELECT h.*,
           CASE WHEN isnan(p) THEN CAST('NaN' AS DOUBLE)
                WHEN lo2_x IS NULL THEN hi2_x
                WHEN hi2_x IS NULL THEN lo2_x
                WHEN lo2_p = p THEN lo2_x
                ELSE lo2_x + (p - lo2_p) * (hi2_x - lo2_x) / (hi2_p - lo2_p) END AS y,
           sim_ok AND coalesce(a.n, 0) >= 2 AS ok
    FROM m_hi2 h LEFT JOIN m_obs_any a ON a.station_id = h.station_id AND a.month = h.month
),
stat_cells AS (
    UNPIVOT (SELECT reach_id, issue_date, valid_time, flow_max_m3s AS "max", flow_75p_m3s AS "75p",
                    flow_avg_m3s AS "avg", flow_25p_m3s AS "25p", flow_min_m3s AS "min", high_res_m3s AS "high_res" FROM st)
    ON "max", "75p", "avg", "25p", "min", "high_res" INTO NAME statistic VALUE flow
),
s_vals AS (
    SELECT r.station_id, c.reach_id, c.issue_date, c.valid_time, c.statistic, c.flow AS x,
           CAST(month(DATE '1970-01-01' + CAST(floor(epoch_us(c.valid_time) / 86400000000) AS INTEGER)) AS INTEGER) AS month
    FROM stat_cells c JOIN resolved r ON r.reach_id = c.reach_id
),
s_lo1 AS (
    SELECT v.*, s.kx AS lo_x, s.kp AS lo_p, s.n AS sim_n
    FROM s_vals v ASOF LEFT JOIN sim_knots s ON v.reach_id = s.reach_id AND v.month = s.month AND v.x >= s.kx
),
s_hi1 AS (
    SELECT l.*, s.kx AS hi_x, s.kp AS hi_p, s.n AS sim_n2
    FROM s_lo1 l ASOF LEFT JOIN sim_knots s ON l.reach_id = s.reach_id AND l.month = s.month AND l.x < s.kx
),
s_prob AS (
    SELECT h.*,
           CASE WHEN isnan(x) THEN CAST('NaN' AS DOUBLE)
                WHEN lo_x IS NULL THEN hi_p
                WHEN hi_x IS NULL THEN 1.0
                WHEN lo_x = x THEN lo_p
                ELSE lo_p + (x - lo_x) * (hi_p - lo_p) / (hi_x - lo_x) END AS p,
           coalesce(sim_n, sim_n2, 0) >= 2 AS sim_ok
    FROM s_hi1 h
),
s_lo2 AS (
    SELECT q.*, o.kx AS lo2_x, o.kp AS lo2_p, o.n AS obs_n
    FROM s_prob q ASOF LEFT JOIN obs_knots o ON q.station_id = o.station_id AND q.month = o.month AND q.p >= o.kp
),
s_hi2 AS (
    SELECT l.*, o.kx AS hi2_x, o.kp AS hi2_p, o.n AS obs_n2
    FROM s_lo2 l ASOF LEFT JOIN obs_knots o ON l.station_id = o.station_id AND l.month = o.month AND l.p < o.kp
),
s_obs_any AS (
    SELECT DISTINCT station_id, month, n FROM obs_knots
),
s_mapped AS (
    SELECT h.*,
           CASE WHEN isnan(p) THEN CAST('NaN' AS DOUBLE)
                WHEN lo2_x IS NULL THEN hi2_x
                WHEN hi2_x IS NULL THEN lo2_x
                WHEN lo2_p = p THEN lo2_x
                ELSE lo2_x + (p - lo2_p) * (hi2_x - lo2_x) / (hi2_p - lo2_p) END AS y,
           sim_ok AND coalesce(a.n, 0) >= 2 AS ok
    FROM s_hi2 h LEFT JOIN s_obs_any a ON a.station_id = h.station_id AND a.month = h.month
),
corr AS (
    SELECT station_id, issue_date, valid_time, member, CASE WHEN ok THEN y ELSE x END AS v, ok
    FROM m_mapped WHERE member <= 51
),
corr_complete AS (
    SELECT station_id, issue_date, valid_time FROM corr
    WHERE NOT isnan(v) GROUP BY ALL HAVING count(DISTINCT member) = 51
),
corr_day AS (
    SELECT c.station_id, c.issue_date, DATE '1970-01-01' + CAST(floor(epoch_us(c.valid_time) / 86400000000) AS INTEGER) AS date, c.member,
           avg((CASE WHEN c.v * 3600 < 0 THEN 0.0 ELSE c.v * 3600 END)) * 24 AS vol, bool_and(c.ok) AS ok
    FROM corr c JOIN corr_complete k
      ON k.station_id = c.station_id AND k.issue_date = c.issue_date AND k.valid_time = c.valid_time
    GROUP BY ALL
),
corr_mean AS (
    SELECT station_id, issue_date, date, avg(vol) AS corrected_mean_m3d, bool_and(ok) AS bias_corrected
    FROM corr_day GROUP BY ALL
),
m_wide AS (
    SELECT station_id, issue_date, date, max(CASE WHEN member = 1 THEN vol END) AS ensemble_01_m3d,
           max(CASE WHEN member = 2 THEN vol END) AS ensemble_02_m3d,
           max(CASE WHEN member = 3 THEN vol END) AS ensemble_03_m3d,
           max(CASE WHEN member = 4 THEN vol END) AS ensemble_04_m3d,
           max(CASE WHEN member = 5 THEN vol END) AS ensemble_05_m3d,
           max(CASE WHEN member = 6 THEN vol END) AS ensemble_06_m3d,
           max(CASE WHEN member = 7 THEN vol END) AS ensemble_07_m3d,
           max(CASE WHEN member = 8 THEN vol END) AS ensemble_08_m3d,
           max(CASE WHEN member = 9 THEN vol END) AS ensemble_09_m3d,
           max(CASE WHEN member = 10 THEN vol END) AS ensemble_10_m3d,
           max(CASE WHEN member = 11 THEN vol END) AS ensemble_11_m3d,
           max(CASE WHEN member = 12 THEN vol END) AS ensemble_12_m3d,
           max(CASE WHEN member = 13 THEN vol END) AS ensemble_13_m3d,
           max(CASE WHEN member = 14 THEN vol END) AS ensemble_14_m3d,
           max(CASE WHEN member = 15 THEN vol END) AS ensemble_15_m3d,
           max(CASE WHEN member = 16 THEN vol END) AS ensemble_16_m3d,
           max(CASE WHEN member = 17 THEN vol END) AS ensemble_17_m3d,
           max(CASE WHEN member = 18 THEN vol END) AS ensemble_18_m3d,
           max(CASE WHEN member = 19 THEN vol END) AS ensemble_19_m3d,
           max(CASE WHEN member = 20 THEN vol END) AS ensemble_20_m3d,
           max(CASE WHEN member = 21 THEN vol END) AS ensemble_21_m3d,
           max(CASE WHEN member = 22 THEN vol END) AS ensemble_22_m3d,
           max(CASE WHEN member = 23 THEN vol END) AS ensemble_23_m3d,
           max(CASE WHEN member = 24 THEN vol END) AS ensemble_24_m3d,
           max(CASE WHEN member = 25 THEN vol END) AS ensemble_25_m3d,
           max(CASE WHEN member = 26 THEN vol END) AS ensemble_26_m3d,
           max(CASE WHEN member = 27 THEN vol END) AS ensemble_27_m3d,
           max(CASE WHEN member = 28 THEN vol END) AS ensemble_28_m3d,
           max(CASE WHEN member = 29 THEN vol END) AS ensemble_29_m3d,
           max(CASE WHEN member = 30 THEN vol END) AS ensemble_30_m3d,
           max(CASE WHEN member = 31 THEN vol END) AS ensemble_31_m3d,
           max(CASE WHEN member = 32 THEN vol END) AS ensemble_32_m3d,
           max(CASE WHEN member = 33 THEN vol END) AS ensemble_33_m3d,
           max(CASE WHEN member = 34 THEN vol END) AS ensemble_34_m3d,
           max(CASE WHEN member = 35 THEN vol END) AS ensemble_35_m3d,
           max(CASE WHEN member = 36 THEN vol END) AS ensemble_36_m3d,
           max(CASE WHEN member = 37 THEN vol END) AS ensemble_37_m3d,
           max(CASE WHEN member = 38 THEN vol END) AS ensemble_38_m3d,
           max(CASE WHEN member = 39 THEN vol END) AS ensemble_39_m3d,
           max(CASE WHEN member = 40 THEN vol END) AS ensemble_40_m3d,
           max(CASE WHEN member = 41 THEN vol END) AS ensemble_41_m3d,
           max(CASE WHEN member = 42 THEN vol END) AS ensemble_42_m3d,
           max(CASE WHEN member = 43 THEN vol END) AS ensemble_43_m3d,
           max(CASE WHEN member = 44 THEN vol END) AS ensemble_44_m3d,
           max(CASE WHEN member = 45 THEN vol END) AS ensemble_45_m3d,
           max(CASE WHEN member = 46 THEN vol END) AS ensemble_46_m3d,
           max(CASE WHEN member = 47 THEN vol END) AS ensemble_47_m3d,
           max(CASE WHEN member = 48 THEN vol END) AS ensemble_48_m3d,
           max(CASE WHEN member = 49 THEN vol END) AS ensemble_49_m3d,
           max(CASE WHEN member = 50 THEN vol END) AS ensemble_50_m3d,
           max(CASE WHEN member = 51 THEN vol END) AS ensemble_51_m3d,
           bool_and(ok) AS m_ok
    FROM corr_day GROUP BY station_id, issue_date, date
),
s_corr AS (
    SELECT station_id, reach_id, issue_date, valid_time, statistic, CASE WHEN ok THEN y ELSE x END AS v, ok
    FROM s_mapped
),
s_wide AS (
    SELECT station_id, reach_id, issue_date, valid_time,
           max(CASE WHEN statistic = 'max' THEN v END) AS smax, max(CASE WHEN statistic = '75p' THEN v END) AS s75,
           max(CASE WHEN statistic = 'avg' THEN v END) AS savg, max(CASE WHEN statistic = '25p' THEN v END) AS s25,
           max(CASE WHEN statistic = 'min' THEN v END) AS smin,
           bool_and(ok) FILTER (WHERE statistic <> 'high_res') AS ok
    FROM s_corr GROUP BY ALL
),
s_day AS (
    SELECT station_id, reach_id, issue_date, DATE '1970-01-01' + CAST(floor(epoch_us(valid_time) / 86400000000) AS INTEGER) AS date,
           max((CASE WHEN smax * 3600 < 0 THEN 0.0 ELSE smax * 3600 END)) * 24 AS flow_max_m3d, avg((CASE WHEN s75 * 3600 < 0 THEN 0.0 ELSE s75 * 3600 END)) * 24 AS flow_75p_m3d,
           sum((CASE WHEN savg * 3600 < 0 THEN 0.0 ELSE savg * 3600 END)) * 24 AS flow_avg_m3d, avg((CASE WHEN s25 * 3600 < 0 THEN 0.0 ELSE s25 * 3600 END)) * 24 AS flow_25p_m3d,
           min((CASE WHEN smin * 3600 < 0 THEN 0.0 ELSE smin * 3600 END)) * 24 AS flow_min_m3d, bool_and(ok) AS s_ok
    FROM s_wide
    WHERE smax IS NOT NULL AND NOT isnan(smax) AND s75 IS NOT NULL AND NOT isnan(s75) AND savg IS NOT NULL AND NOT isnan(savg) AND s25 IS NOT NULL AND NOT isnan(s25) AND smin IS NOT NULL AND NOT isnan(smin)
    GROUP BY ALL
),
station_reach AS (
    SELECT station_id, reach_id FROM resolved
)
SELECT coalesce(w.station_id, s.station_id) AS station_id,
       coalesce(r.reach_id, s.reach_id) AS reach_id,
       coalesce(w.issue_date, s.issue_date) AS issue_date,
       strftime(coalesce(w.issue_date, s.issue_date), '%m_%Y') AS issue_month,
       coalesce(w.date, s.date) AS date,
       w.ensemble_01_m3d, w.ensemble_02_m3d, w.ensemble_03_m3d, w.ensemble_04_m3d, w.ensemble_05_m3d, w.ensemble_06_m3d, w.ensemble_07_m3d, w.ensemble_08_m3d, w.ensemble_09_m3d, w.ensemble_10_m3d, w.ensemble_11_m3d, w.ensemble_12_m3d, w.ensemble_13_m3d, w.ensemble_14_m3d, w.ensemble_15_m3d, w.ensemble_16_m3d, w.ensemble_17_m3d, w.ensemble_18_m3d, w.ensemble_19_m3d, w.ensemble_20_m3d, w.ensemble_21_m3d, w.ensemble_22_m3d, w.ensemble_23_m3d, w.ensemble_24_m3d, w.ensemble_25_m3d, w.ensemble_26_m3d, w.ensemble_27_m3d, w.ensemble_28_m3d, w.ensemble_29_m3d, w.ensemble_30_m3d, w.ensemble_31_m3d, w.ensemble_32_m3d, w.ensemble_33_m3d, w.ensemble_34_m3d, w.ensemble_35_m3d, w.ensemble_36_m3d, w.ensemble_37_m3d, w.ensemble_38_m3d, w.ensemble_39_m3d, w.ensemble_40_m3d, w.ensemble_41_m3d, w.ensemble_42_m3d, w.ensemble_43_m3d, w.ensemble_44_m3d, w.ensemble_45_m3d, w.ensemble_46_m3d, w.ensemble_47_m3d, w.ensemble_48_m3d, w.ensemble_49_m3d, w.ensemble_50_m3d, w.ensemble_51_m3d,
       s.flow_max_m3d, s.flow_75p_m3d, s.flow_avg_m3d, s.flow_25p_m3d, s.flow_min_m3d,
       (w.station_id IS NOT NULL AND s.station_id IS NOT NULL) AS aligned,
       coalesce(w.m_ok, s.s_ok, false) AS bias_corrected
FROM m_wide w
FULL JOIN s_day s ON w.station_id = s.station_id AND w.issue_date = s.issue_date AND w.date = s.date
LEFT JOIN station_reach r ON r.station_id = w.station_id
