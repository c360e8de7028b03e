-- Each resolved station's latest-landing member values (1-52).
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
)
SELECT r.station_id, m.reach_id, m.issue_date, m.valid_time, m.member, m.flow AS flow_m3s
FROM members m JOIN resolved r ON r.reach_id = m.reach_id
