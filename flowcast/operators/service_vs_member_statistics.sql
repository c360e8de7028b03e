-- Service statistics beside statistics recomputed over members 1-51, per complete timestep.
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
)
, recomputed AS (
    SELECT m.reach_id, m.issue_date, m.valid_time,
           max(m.flow) AS max_members, quantile_cont(m.flow, 0.75) AS p75_members, avg(m.flow) AS avg_members,
           quantile_cont(m.flow, 0.25) AS p25_members, min(m.flow) AS min_members
    FROM members m JOIN complete c ON m.reach_id = c.reach_id AND m.issue_date = c.issue_date AND m.valid_time = c.valid_time
    WHERE m.member <= 51
    GROUP BY ALL
)
SELECT r.reach_id, r.issue_date, r.valid_time,
       r.max_members, s.flow_max_m3s AS max_service, r.p75_members, s.flow_75p_m3s AS p75_service,
       r.avg_members, s.flow_avg_m3s AS avg_service, r.p25_members, s.flow_25p_m3s AS p25_service,
       r.min_members, s.flow_min_m3s AS min_service
FROM recomputed r JOIN st s ON r.reach_id = s.reach_id AND r.issue_date = s.issue_date AND r.valid_time = s.valid_time
