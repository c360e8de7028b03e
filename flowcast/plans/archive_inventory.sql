-- Files and rows per archive month and station.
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
day_members AS (
    SELECT m.reach_id, m.issue_date, DATE '1970-01-01' + CAST(floor(epoch_us(m.valid_time) / 86400000000) AS INTEGER) AS date, m.member,
           avg((CASE WHEN m.flow * 3600 < 0 THEN 0.0 ELSE m.flow * 3600 END)) * 24 AS flow_m3d
    FROM members m
    JOIN complete c ON m.reach_id = c.reach_id AND m.issue_date = c.issue_date AND m.valid_time = c.valid_time
    WHERE m.member <= 51
    GROUP BY ALL
),
day_wide AS (
    SELECT reach_id, issue_date, date,
           max(CASE WHEN member = 1 THEN flow_m3d END) AS ensemble_01_m3d,
           max(CASE WHEN member = 2 THEN flow_m3d END) AS ensemble_02_m3d,
           max(CASE WHEN member = 3 THEN flow_m3d END) AS ensemble_03_m3d,
           max(CASE WHEN member = 4 THEN flow_m3d END) AS ensemble_04_m3d,
           max(CASE WHEN member = 5 THEN flow_m3d END) AS ensemble_05_m3d,
           max(CASE WHEN member = 6 THEN flow_m3d END) AS ensemble_06_m3d,
           max(CASE WHEN member = 7 THEN flow_m3d END) AS ensemble_07_m3d,
           max(CASE WHEN member = 8 THEN flow_m3d END) AS ensemble_08_m3d,
           max(CASE WHEN member = 9 THEN flow_m3d END) AS ensemble_09_m3d,
           max(CASE WHEN member = 10 THEN flow_m3d END) AS ensemble_10_m3d,
           max(CASE WHEN member = 11 THEN flow_m3d END) AS ensemble_11_m3d,
           max(CASE WHEN member = 12 THEN flow_m3d END) AS ensemble_12_m3d,
           max(CASE WHEN member = 13 THEN flow_m3d END) AS ensemble_13_m3d,
           max(CASE WHEN member = 14 THEN flow_m3d END) AS ensemble_14_m3d,
           max(CASE WHEN member = 15 THEN flow_m3d END) AS ensemble_15_m3d,
           max(CASE WHEN member = 16 THEN flow_m3d END) AS ensemble_16_m3d,
           max(CASE WHEN member = 17 THEN flow_m3d END) AS ensemble_17_m3d,
           max(CASE WHEN member = 18 THEN flow_m3d END) AS ensemble_18_m3d,
           max(CASE WHEN member = 19 THEN flow_m3d END) AS ensemble_19_m3d,
           max(CASE WHEN member = 20 THEN flow_m3d END) AS ensemble_20_m3d,
           max(CASE WHEN member = 21 THEN flow_m3d END) AS ensemble_21_m3d,
           max(CASE WHEN member = 22 THEN flow_m3d END) AS ensemble_22_m3d,
           max(CASE WHEN member = 23 THEN flow_m3d END) AS ensemble_23_m3d,
           max(CASE WHEN member = 24 THEN flow_m3d END) AS ensemble_24_m3d,
           max(CASE WHEN member = 25 THEN flow_m3d END) AS ensemble_25_m3d,
           max(CASE WHEN member = 26 THEN flow_m3d END) AS ensemble_26_m3d,
           max(CASE WHEN member = 27 THEN flow_m3d END) AS ensemble_27_m3d,
           max(CASE WHEN member = 28 THEN flow_m3d END) AS ensemble_28_m3d,
           max(CASE WHEN member = 29 THEN flow_m3d END) AS ensemble_29_m3d,
           max(CASE WHEN member = 30 THEN flow_m3d END) AS ensemble_30_m3d,
           max(CASE WHEN member = 31 THEN flow_m3d END) AS ensemble_31_m3d,
           max(CASE WHEN member = 32 THEN flow_m3d END) AS ensemble_32_m3d,
           max(CASE WHEN member = 33 THEN flow_m3d END) AS ensemble_33_m3d,
           max(CASE WHEN member = 34 THEN flow_m3d END) AS ensemble_34_m3d,
           max(CASE WHEN member = 35 THEN flow_m3d END) AS ensemble_35_m3d,
           max(CASE WHEN member = 36 THEN flow_m3d END) AS ensemble_36_m3d,
           max(CASE WHEN member = 37 THEN flow_m3d END) AS ensemble_37_m3d,
           max(CASE WHEN member = 38 THEN flow_m3d END) AS ensemble_38_m3d,
           max(CASE WHEN member = 39 THEN flow_m3d END) AS ensemble_39_m3d,
           max(CASE WHEN member = 40 THEN flow_m3d END) AS ensemble_40_m3d,
           max(CASE WHEN member = 41 THEN flow_m3d END) AS ensemble_41_m3d,
           max(CASE WHEN member = 42 THEN flow_m3d END) AS ensemble_42_m3d,
           max(CASE WHEN member = 43 THEN flow_m3d END) AS ensemble_43_m3d,
           max(CASE WHEN member = 44 THEN flow_m3d END) AS ensemble_44_m3d,
           max(CASE WHEN member = 45 THEN flow_m3d END) AS ensemble_45_m3d,
           max(CASE WHEN member = 46 THEN flow_m3d END) AS ensemble_46_m3d,
           max(CASE WHEN member = 47 THEN flow_m3d END) AS ensemble_47_m3d,
           max(CASE WHEN member = 48 THEN flow_m3d END) AS ensemble_48_m3d,
           max(CASE WHEN member = 49 THEN flow_m3d END) AS ensemble_49_m3d,
           max(CASE WHEN member = 50 THEN flow_m3d END) AS ensemble_50_m3d,
           max(CASE WHEN member = 51 THEN flow_m3d END) AS ensemble_51_m3d
    FROM day_members
    GROUP BY ALL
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
),
reach_day AS (
    SELECT coalesce(w.reach_id, s.reach_id) AS reach_id,
           coalesce(w.issue_date, s.issue_date) AS issue_date,
           coalesce(w.date, s.date) AS date,
           w.ensemble_01_m3d, w.ensemble_02_m3d, w.ensemble_03_m3d, w.ensemble_04_m3d, w.ensemble_05_m3d, w.ensemble_06_m3d, w.ensemble_07_m3d, w.ensemble_08_m3d, w.ensemble_09_m3d, w.ensemble_10_m3d, w.ensemble_11_m3d, w.ensemble_12_m3d, w.ensemble_13_m3d, w.ensemble_14_m3d, w.ensemble_15_m3d, w.ensemble_16_m3d, w.ensemble_17_m3d, w.ensemble_18_m3d, w.ensemble_19_m3d, w.ensemble_20_m3d, w.ensemble_21_m3d, w.ensemble_22_m3d, w.ensemble_23_m3d, w.ensemble_24_m3d, w.ensemble_25_m3d, w.ensemble_26_m3d, w.ensemble_27_m3d, w.ensemble_28_m3d, w.ensemble_29_m3d, w.ensemble_30_m3d, w.ensemble_31_m3d, w.ensemble_32_m3d, w.ensemble_33_m3d, w.ensemble_34_m3d, w.ensemble_35_m3d, w.ensemble_36_m3d, w.ensemble_37_m3d, w.ensemble_38_m3d, w.ensemble_39_m3d, w.ensemble_40_m3d, w.ensemble_41_m3d, w.ensemble_42_m3d, w.ensemble_43_m3d, w.ensemble_44_m3d, w.ensemble_45_m3d, w.ensemble_46_m3d, w.ensemble_47_m3d, w.ensemble_48_m3d, w.ensemble_49_m3d, w.ensemble_50_m3d, w.ensemble_51_m3d,
           s.flow_max_m3d, s.flow_75p_m3d, s.flow_avg_m3d, s.flow_25p_m3d, s.flow_min_m3d,
           (w.reach_id IS NOT NULL AND s.reach_id IS NOT NULL) AS aligned
    FROM day_wide w
    FULL JOIN day_stats s ON w.reach_id = s.reach_id AND w.issue_date = s.issue_date AND w.date = s.date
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
run AS (
    SELECT r.station_id, d.reach_id, d.issue_date, strftime(d.issue_date, '%m_%Y') AS issue_month, d.date,
           d.ensemble_01_m3d, d.ensemble_02_m3d, d.ensemble_03_m3d, d.ensemble_04_m3d, d.ensemble_05_m3d, d.ensemble_06_m3d, d.ensemble_07_m3d, d.ensemble_08_m3d, d.ensemble_09_m3d, d.ensemble_10_m3d, d.ensemble_11_m3d, d.ensemble_12_m3d, d.ensemble_13_m3d, d.ensemble_14_m3d, d.ensemble_15_m3d, d.ensemble_16_m3d, d.ensemble_17_m3d, d.ensemble_18_m3d, d.ensemble_19_m3d, d.ensemble_20_m3d, d.ensemble_21_m3d, d.ensemble_22_m3d, d.ensemble_23_m3d, d.ensemble_24_m3d, d.ensemble_25_m3d, d.ensemble_26_m3d, d.ensemble_27_m3d, d.ensemble_28_m3d, d.ensemble_29_m3d, d.ensemble_30_m3d, d.ensemble_31_m3d, d.ensemble_32_m3d, d.ensemble_33_m3d, d.ensemble_34_m3d, d.ensemble_35_m3d, d.ensemble_36_m3d, d.ensemble_37_m3d, d.ensemble_38_m3d, d.ensemble_39_m3d, d.ensemble_40_m3d, d.ensemble_41_m3d, d.ensemble_42_m3d, d.ensemble_43_m3d, d.ensemble_44_m3d, d.ensemble_45_m3d, d.ensemble_46_m3d, d.ensemble_47_m3d, d.ensemble_48_m3d, d.ensemble_49_m3d, d.ensemble_50_m3d, d.ensemble_51_m3d,
           d.flow_max_m3d, d.flow_75p_m3d, d.flow_avg_m3d, d.flow_25p_m3d, d.flow_min_m3d,
           d.aligned, false AS bias_corrected
    FROM reach_day d JOIN resolved r ON r.reach_id = d.reach_id
)
SELECT issue_month, station_id, count(DISTINCT issue_date) AS n_files, count(*) AS n_rows,
       min(issue_date) AS first_issue, max(issue_date) AS last_issue, count(*) FILTER (WHERE NOT aligned) AS n_misaligned
FROM run GROUP BY issue_month, station_id
