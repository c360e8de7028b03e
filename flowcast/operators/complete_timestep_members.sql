-- Members 1-51 of the timesteps where all 51 are present and not NaN.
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
)
SELECT m.reach_id, m.issue_date, m.valid_time, m.member, m.flow AS flow_m3s
FROM members m JOIN complete c ON m.reach_id = c.reach_id AND m.issue_date = c.issue_date AND m.valid_time = c.valid_time
WHERE m.member <= 51
