-- Resolved stations with observed and simulated history flags.
WITH req AS (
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
)
SELECT r.station_id, r.reach_id,
       r.station_id IN (SELECT station_id FROM obs WHERE flow_cmd IS NOT NULL) AS has_history,
       r.reach_id IN (SELECT reach_id FROM simulated_flow WHERE flow_m3s IS NOT NULL) AS has_simulated,
       (r.station_id IN (SELECT station_id FROM obs WHERE flow_cmd IS NOT NULL)
        AND r.reach_id IN (SELECT reach_id FROM simulated_flow WHERE flow_m3s IS NOT NULL)) AS eligible
FROM resolved r
