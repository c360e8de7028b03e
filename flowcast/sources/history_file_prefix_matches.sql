-- Flow files and the requested station ids that prefix their names.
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
)
SELECT source_file, station_id, longest,
       longest AND source_file = min(CASE WHEN longest THEN source_file END) OVER (PARTITION BY station_id) AS chosen
FROM owned
